"""Graph analysis of country co-occurrence.

The expensive aggregation happens upstream: the co-occurrence table has at most one row per domain and pair of
monitored names, regardless of the size of Silver.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.numbers import share_of_group_total, total
from airtime.operators.communities import find_communities
from airtime.operators.frequent import find_frequent_itemsets
from airtime.operators.propagation import propagate
from airtime.plans.gold import symmetrize_pairs
from airtime.plans.reports import country_blocs
from airtime.sources.scratch import materialize

DAMPING = 0.85
SET_SIZES = (3, 4)
MIN_SET_VIDEOS = 3
VIDEOS_PER_SET = 200


def _cross_domain_edges(pairs: DataFrame) -> DataFrame:
    grouped_edges = symmetrize_pairs(pairs).groupBy(
        F.col("pais").alias("node"), "partner"
    )
    return grouped_edges.agg(F.sum("mencoes_juntos").alias("weight"))


def country_centrality(pairs: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute each country's weighted PageRank (``score``) and weighted degree (``strength``) per domain."""
    edges = symmetrize_pairs(materialize(pairs)).withColumnRenamed("dominio", "graph")
    nodes = edges.groupBy("graph", F.col("pais").alias("node")).agg(
        F.sum("mencoes_juntos").alias("strength")
    )
    restarts = nodes.selectExpr(
        "graph",
        "node",
        "'rank' AS label",
        f"(1 - {damping}D) / count(*) OVER (PARTITION BY graph) AS weight",
    )
    transitions = edges.withColumn(
        "weight", damping * share_of_group_total("mencoes_juntos", "graph", "pais")
    ).selectExpr("graph", "partner AS node", "pais AS source", "weight")
    return (
        propagate(restarts.unionByName(transitions, allowMissingColumns=True))
        .join(nodes, ["graph", "node"])
        .selectExpr("graph AS dominio", "node AS pais", "strength", "value AS score")
    )


def infer_blocs(pairs: DataFrame, countries: DataFrame) -> DataFrame:
    """For each country without a bloc, compute its ``affinity`` to every reachable bloc.

    Affinity is the probability that a random walk on the co-occurrence graph reaches that bloc before any other.
    """
    transitions = (
        _cross_domain_edges(pairs)
        .join(
            countries.filter("bloco IS NOT NULL").selectExpr("pais AS node"),
            "node",
            "left_anti",
        )
        .withColumn("weight", share_of_group_total("weight", "node"))
        .join(
            countries.selectExpr("pais AS partner", "bloco AS label"), "partner", "left"
        )
        .selectExpr(
            "'all' AS graph",
            "node",
            "label",
            "if(label IS NULL, partner, NULL) AS source",
            "weight",
        )
    )
    return propagate(transitions).selectExpr(
        "node AS pais", "label AS bloco", "value AS affinity"
    )


def country_communities(pairs: DataFrame, countries: DataFrame) -> DataFrame:
    """Detect communities in the co-occurrence graph and return them alongside the manually assigned blocs."""
    return (
        find_communities(_cross_domain_edges(pairs))
        .withColumnRenamed("node", "pais")
        .join(country_blocs(countries), "pais")
        .select("pais", "bloco", "community")
    )


def frequent_country_sets(video_mentions: DataFrame) -> DataFrame:
    """Find sets of three or four countries that co-occur in at least three videos, with a minimum support of 0.5%."""
    baskets = materialize(
        video_mentions.groupBy("video_id")
        .agg(F.sort_array(F.collect_list("pais")).alias("items"))
        .groupBy("items")
        .count()
    )
    video_count = baskets.agg(total("count")).first()[0]
    return (
        find_frequent_itemsets(
            baskets,
            max(MIN_SET_VIDEOS, math.ceil(video_count / VIDEOS_PER_SET)),
            max(SET_SIZES),
        )
        .filter(F.size("members") >= min(SET_SIZES))
        .select(
            F.array_join("members", "|").alias("members"),
            F.size("members").alias("size"),
            F.col("count").alias("videos"),
            (F.col("count") / video_count).alias("support"),
        )
    )
