"""The Gold mention and co-occurrence tables, and the metrics derived from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.operators.ranking import first_per_group
from airtime.plans.coverage import PAIR_KEY, Coverage


def _aggregate_totals(per_video: DataFrame, *keys: str) -> DataFrame:
    return per_video.groupBy("dominio", *keys).agg(
        F.sum("mencoes").alias("mencoes"),
        F.count("*").alias("videos"),
        (F.sum("seconds") / 60).alias("minutes"),
    )


def mention_totals(coverage: Coverage) -> DataFrame:
    """Aggregate the matched segment count (``mencoes``), ``videos`` and ``minutes`` per domain and country."""
    return _aggregate_totals(coverage.video_mentions, "pais")


def pair_totals(coverage: Coverage) -> DataFrame:
    """Aggregate mention metrics per domain and country pair. Includes self-pairs, so it covers both Gold tables."""
    return _aggregate_totals(coverage.video_pairs, *PAIR_KEY)


def mentions_from_pairs(pairs: DataFrame) -> DataFrame:
    """Derive ``mention_totals`` from the self-pairs in ``pair_totals``."""
    return (
        pairs.filter(F.col("pais_a") == F.col("pais_b"))
        .withColumnRenamed("pais_a", "pais")
        .drop("pais_b")
    )


def cooccurrence_from_pairs(pairs: DataFrame) -> DataFrame:
    """Derive co-occurrence counts from ``pair_totals`` by excluding self-pairs."""
    return pairs.filter(F.col("pais_a") != F.col("pais_b")).select(
        "dominio", *PAIR_KEY, F.col("mencoes").alias("mencoes_juntos")
    )


def cooccurrence(coverage: Coverage) -> DataFrame:
    """Count the segments that mention both countries, per domain and country pair."""
    return cooccurrence_from_pairs(pair_totals(coverage))


def domain_totals(topic_filter: DataFrame) -> DataFrame:
    """Count total and on-topic videos per domain, from topic filter results or ``video_contributions``."""
    return topic_filter.groupBy("dominio").agg(
        F.count("passes").alias("videos"), F.count_if("passes").alias("passing_videos")
    )


def video_contributions(coverage: Coverage) -> DataFrame:
    """Return each video's contributions to Gold: one row with its ``passes`` flag and one per mentioned pair."""
    pairs = coverage.video_pairs.select(
        "video_id", "dominio", *PAIR_KEY, "mencoes", "seconds"
    )
    return coverage.gate.select("video_id", "dominio", "passes").unionByName(
        pairs, allowMissingColumns=True
    )


def pair_totals_from_ledger(ledger: DataFrame) -> DataFrame:
    """Compute ``pair_totals`` from a set of ``video_contributions`` rows."""
    return _aggregate_totals(ledger.filter("pais_a IS NOT NULL"), *PAIR_KEY)


def update_totals(
    totals: DataFrame, old: DataFrame, new: DataFrame, *keys: str
) -> DataFrame:
    """Incrementally update totals per domain and keys by subtracting ``old`` and adding ``new``.

    Rows whose first metric is no longer positive are dropped.
    """
    metric_cols = [name for name in new.columns if name not in ("dominio", *keys)]
    retractions = old.withColumns({name: -F.col(name) for name in metric_cols})
    return (
        totals.select(*new.columns)
        .unionByName(retractions)
        .unionByName(new)
        .groupBy("dominio", *keys)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .filter(F.col(metric_cols[0]) > 0)
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, as ``pais`` and ``partner``."""
    directions = [
        F.struct(F.col(src).alias("pais"), F.col(dst).alias("partner"))
        for src, dst in (PAIR_KEY, PAIR_KEY[::-1])
    ]
    return pairs.select("*", F.inline(F.array(*directions))).drop(*PAIR_KEY)


def closest_country(pairs: DataFrame) -> DataFrame:
    """Return the most frequent partner and the partner count per domain and country in the co-occurrence table."""
    country_key = ["dominio", "pais"]
    directed_pairs = symmetrize_pairs(pairs).withColumn(
        "partners", F.count("*").over(Window.partitionBy(*country_key))
    )
    return first_per_group(
        directed_pairs, country_key, [F.desc("mencoes_juntos"), "partner"]
    ).select(*country_key, "partner", "mencoes_juntos", "partners")


def pair_association(coverage: Coverage) -> DataFrame:
    """Compute each pair's Jaccard index and lift, which normalize co-occurrence by each country's frequency."""
    coverage = coverage.with_stored_gate()
    segment_counts = coverage.passing.groupBy("dominio").agg(
        F.sum("segments").alias("n")
    )
    marginal_count = F.max(F.when(F.col("pais_a") == F.col("pais_b"), F.col("mencoes")))
    n_a, n_b, n_ab, n_total = (
        F.col(name).cast("double") for name in ("a", "b", "mencoes", "n")
    )
    return (
        pair_totals(coverage)
        .withColumn("a", marginal_count.over(Window.partitionBy("dominio", "pais_a")))
        .withColumn("b", marginal_count.over(Window.partitionBy("dominio", "pais_b")))
        .filter(F.col("pais_a") != F.col("pais_b"))
        .join(segment_counts, "dominio")
        .select(
            "dominio",
            *PAIR_KEY,
            F.col("mencoes").alias("mencoes_juntos"),
            (n_ab / (n_a + n_b - n_ab)).alias("jaccard"),
            (n_ab * n_total / (n_a * n_b)).alias("lift"),
        )
    )
