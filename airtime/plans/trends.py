"""Coverage trends by video publication day or week.

All windows run over daily or weekly aggregates, so their size is bounded by the date range and the country list.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtime.functions.numbers import zero_if_null, share_of_group_total
from airtime.operators.ranking import first_per_group
from airtime.plans.coverage import PAIR_KEY, Coverage, with_publication_date
from airtime.plans.reports import country_blocs

WEEK = 7
SPIKE_MIN_MENTIONS = 10
SPIKE_MIN_RATIO = 3
EMERGING_MIN_MENTIONS = 3
EMERGING_BASELINE_DAYS = 4 * WEEK


def calendar_window(
    keys: list[str], date_col: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Build a range window per ``keys``, from ``start_offset`` to ``end_offset`` days relative to each row's date."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start_offset, end_offset)
    )


def daily_share_of_voice(coverage: Coverage, state: DataFrame) -> DataFrame:
    """Compute each country's daily mentions, minutes and share of voice, plus trailing seven-day minutes and share."""

    def sum_trailing_minutes(*keys: str):
        return F.sum("minutes").over(calendar_window(list(keys), "day", 1 - WEEK, 0))

    return (
        with_publication_date(coverage.video_mentions, state)
        .groupBy("dominio", "day", "pais")
        .agg(
            F.sum("mencoes").alias("mencoes"), (F.sum("seconds") / 60).alias("minutes")
        )
        .withColumn("domain_7d", sum_trailing_minutes("dominio"))
        .withColumn("share", share_of_group_total("minutes", "dominio", "day"))
        .withColumn("minutes_7d", sum_trailing_minutes("dominio", "pais"))
        .withColumn("share_7d", F.col("minutes_7d") / F.col("domain_7d"))
        .drop("domain_7d")
    )


def detect_mention_spikes(coverage: Coverage, state: DataFrame) -> DataFrame:
    """Find days when a country's mentions reach ``SPIKE_MIN_RATIO`` times its daily average over the prior seven days."""
    weekly_rate = WEEK * F.col("mencoes")
    baseline = zero_if_null(
        F.sum("mencoes").over(calendar_window(["dominio", "pais"], "day", -WEEK, -1))
    )
    return (
        with_publication_date(coverage.video_mentions, state)
        .groupBy("dominio", "pais", "day")
        .agg(
            F.sum("mencoes").alias("mencoes"),
            F.count_distinct("channel_id").alias("channels"),
        )
        .withColumn("first_day", F.min("day").over(Window.partitionBy("dominio")))
        .withColumn("previous_7d", baseline)
        .filter(F.datediff("day", "first_day") >= WEEK)
        .filter(
            (F.col("mencoes") >= SPIKE_MIN_MENTIONS)
            & (weekly_rate >= SPIKE_MIN_RATIO * F.col("previous_7d"))
        )
        .withColumn("ratio", F.try_divide(weekly_rate, "previous_7d"))
        .select("dominio", "pais", "day", "mencoes", "previous_7d", "ratio", "channels")
    )


def weekly_top_bloc(coverage: Coverage, state: DataFrame) -> DataFrame:
    """Return the most mentioned bloc per domain and week, flagging changes from the previous calendar week."""
    weekly = (
        with_publication_date(coverage.video_mentions, state)
        .join(country_blocs(coverage.countries), "pais")
        .groupBy("dominio", "week", "bloco")
        .agg(F.sum("mencoes").alias("mencoes"))
        .withColumn("share", share_of_group_total("mencoes", "dominio", "week"))
    )
    return (
        first_per_group(weekly, ["dominio", "week"], [F.desc("mencoes"), "bloco"])
        .withColumn(
            "previous_bloco",
            F.max("bloco").over(calendar_window(["dominio"], "week", -WEEK, -WEEK)),
        )
        .withColumn(
            "shifted",
            F.coalesce(F.col("previous_bloco") != F.col("bloco"), F.lit(False)),
        )
    )


def detect_emerging_pairs(coverage: Coverage, state: DataFrame) -> DataFrame:
    """Find weeks when a country pair co-occurs more often than in the previous four weeks combined."""
    pair_keys = ["dominio", *PAIR_KEY]
    pair_count = F.col("mencoes_juntos")
    baseline = zero_if_null(
        F.sum(pair_count).over(
            calendar_window(pair_keys, "week", -EMERGING_BASELINE_DAYS, -1)
        )
    )
    return (
        with_publication_date(coverage.video_pairs, state)
        .groupBy("dominio", "week", *PAIR_KEY)
        .agg(F.sum("mencoes").alias("mencoes_juntos"))
        .withColumn("first_week", F.min("week").over(Window.partitionBy("dominio")))
        .filter(F.col("pais_a") != F.col("pais_b"))
        .withColumn("previous_4w", baseline)
        .withColumn(
            "is_new",
            F.col("week") == F.min("week").over(Window.partitionBy(*pair_keys)),
        )
        .filter(F.datediff("week", "first_week") >= EMERGING_BASELINE_DAYS)
        .filter(
            (pair_count >= EMERGING_MIN_MENTIONS) & (pair_count > F.col("previous_4w"))
        )
        .drop("first_week")
    )
