"""Dashboard reports: Gold enriched with display names and blocs. Per-domain size is bounded by the country list."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.numbers import zero_if_null, share_of_group_total
from airtime.functions.text import sentence_case
from airtime.operators.ranking import top_per_group
from airtime.plans.coverage import PAIR_KEY
from airtime.settings import OTHER_BLOC

TOP_PAIRS = 20


def country_blocs(countries: DataFrame) -> DataFrame:
    """Map each ``pais`` to its ``bloco``, defaulting to ``OTHER_BLOC``."""
    return countries.select(
        "pais", F.coalesce("bloco", F.lit(OTHER_BLOC)).alias("bloco")
    )


def country_labels(countries: DataFrame) -> DataFrame:
    """Fill missing display names (``pais_pt``) with the sentence-cased country name."""
    return countries.withColumn(
        "pais_pt", F.coalesce("pais_pt", sentence_case(F.col("pais")))
    )


def bloc_mentions(mentions: DataFrame, countries: DataFrame) -> DataFrame:
    """Sum Gold mentions by domain and bloc, with each bloc's percentage of the domain total."""
    return (
        mentions.join(country_blocs(countries), "pais", "left")
        .fillna({"bloco": OTHER_BLOC})
        .groupBy("dominio", "bloco")
        .agg(F.sum("mencoes").alias("mencoes"))
        .withColumn("percent", 100 * share_of_group_total("mencoes", "dominio"))
    )


def country_ranking(mentions: DataFrame, countries: DataFrame) -> DataFrame:
    """Rank countries per domain by ascending Gold mentions, excluding those without the English name the map requires."""
    rank_window = Window.partitionBy("dominio").orderBy(
        "mencoes", "pais_ingles", "pais_pt"
    )
    return (
        mentions.join(
            country_labels(countries).filter(F.col("pais_ingles").isNotNull()), "pais"
        )
        .groupBy("dominio", "pais_ingles", "pais_pt")
        .agg(F.sum("mencoes").alias("mencoes"))
        .withColumn("position", F.row_number().over(rank_window))
    )


def top_pairs(
    pairs: DataFrame, countries: DataFrame, limit: int = TOP_PAIRS
) -> DataFrame:
    """Return each domain's most frequent country pairs, with display names."""
    top = top_per_group(
        pairs, ["dominio"], [F.desc("mencoes_juntos"), *PAIR_KEY], limit
    )
    for country_col, label_col in zip(PAIR_KEY, ("label_a", "label_b")):
        names = countries.select(
            F.col("pais").alias(country_col), F.col("pais_pt").alias(label_col)
        )
        top = top.join(names, country_col, "left").withColumn(
            label_col, F.coalesce(label_col, sentence_case(F.col(country_col)))
        )
    return top.select("dominio", "position", "label_a", "label_b", "mencoes_juntos")


def headlines(
    domains: DataFrame, blocs: DataFrame, ranking: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the top bloc, country and pair per domain. A null ``published_at`` in ``domains`` means no Gold data."""

    def most_mentioned(column: str):
        return F.min_by(column, F.struct(-F.col("mencoes"), column))

    top_bloc = blocs.groupBy("dominio").agg(
        F.sum("mencoes").alias("mencoes"), most_mentioned("bloco").alias("focus_bloc")
    )
    top_country = ranking.groupBy("dominio").agg(
        most_mentioned("pais_pt").alias("top_country")
    )
    published_at_utc = F.expr(
        "timestampadd(SECOND, unix_seconds(published_at), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    updated_label = F.regexp_replace(
        published_at_utc.cast("string"), r"(\d+)-(\d+)-(\d+) (\d+:\d+).*", "$3/$2/$1 $4"
    )
    return (
        domains.join(top_bloc, "dominio", "left")
        .join(top_country, "dominio", "left")
        .join(pairs.filter(F.col("position") == 1), "dominio", "left")
        .select(
            "dominio",
            F.col("published_at").isNotNull().alias("has_gold"),
            zero_if_null("mencoes").alias("mencoes"),
            "focus_bloc",
            "top_country",
            F.col("label_a").alias("top_pair_a"),
            F.col("label_b").alias("top_pair_b"),
            updated_label.alias("updated_label"),
        )
    )
