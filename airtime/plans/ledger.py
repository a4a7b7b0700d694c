"""Incremental maintenance of mention counts without rescanning historical Silver data.

The ledger stores the contribution of each video's current copy to the totals. A newer copy adds its own counts and
retracts those of the copy it supersedes.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.plans.copies import COPY_KEY
from airtime.plans.coverage import match_countries, aggregate_mentions
from airtime.plans.gate import match_copy_terms
from airtime.settings import Configuration

_COUNTRY_KEY = ["dominio", "pais"]


def build_ledger_entries(silver: DataFrame, config: Configuration) -> DataFrame:
    """Return one row per copy with per-country ``counts``, which is null if the copy has no mentions or is off topic."""
    counts = (
        aggregate_mentions(match_countries(silver, config.countries), "pais")
        .groupBy(*COPY_KEY)
        .agg(F.collect_list(F.struct("pais", "mencoes", "seconds")).alias("counts"))
    )
    term_matches = match_copy_terms(silver, config.channels)
    return term_matches.join(counts, COPY_KEY, "left").select(
        *COPY_KEY, F.when(F.col("passes"), F.col("counts")).alias("counts")
    )


def find_superseding_entries(ledger: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming entries that are newer than the stored ones, each with the entry it ``replaces``.

    Window partitions stay small because a video has at most one entry per day and domain.
    """
    existing = ledger.withColumn("stored", F.lit(True))
    video_window = Window.partitionBy("video_id").orderBy("dt", "dominio", "stored")
    forward_window = video_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        existing.unionByName(incoming.withColumn("stored", F.lit(False)))
        .withColumn("replaces", F.lag(F.struct("dominio", "counts")).over(video_window))
        .withColumn("outdated", F.max("stored").over(forward_window))
        .filter(~F.col("outdated"))
        .drop("stored", "outdated")
    )


def build_retractions(
    invalidated: DataFrame, incoming: DataFrame, today: date
) -> DataFrame:
    """Build retraction-only changes, using ``replaces`` as in ``find_superseding_entries``.

    Each is dated on the video's next copy, or today if there is none, but never before the entry it retracts.
    """
    next_copy_dates = incoming.groupBy("video_id").agg(F.min("dt").alias("next_day"))
    retraction_date = F.greatest("dt", F.coalesce("next_day", F.lit(today))).alias("dt")
    replaces = F.struct("dominio", "counts").alias("replaces")
    return invalidated.join(next_copy_dates, "video_id", "left").select(
        "video_id", "dominio", retraction_date, replaces
    )


def daily_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate ledger changes into net ``mencoes`` and ``minutes`` deltas per day, domain and country."""
    added = F.struct("dominio", "counts", F.lit(1).alias("sign"))
    retracted = F.struct("replaces.dominio", "replaces.counts", F.lit(-1).alias("sign"))
    return (
        changes.select("dt", F.inline(F.array(added, retracted)))
        .select("dt", "dominio", "sign", F.inline("counts"))
        .groupBy("dt", *_COUNTRY_KEY)
        .agg(
            F.sum(F.col("sign") * F.col("mencoes")).alias("mencoes"),
            (F.sum(F.col("sign") * F.col("seconds")) / 60).alias("minutes"),
        )
    )


def apply_deltas(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add the deltas to the totals, dropping countries with no remaining mentions."""
    return (
        totals.unionByName(deltas.drop("dt"))
        .groupBy(*_COUNTRY_KEY)
        .agg(F.sum("mencoes").alias("mencoes"), F.sum("minutes").alias("minutes"))
        .filter(F.col("mencoes") > 0)
    )


def change_log(change_log: DataFrame, deltas: DataFrame) -> DataFrame:
    """Merge the deltas into the change log, returning each non-zero daily ``delta`` with its running total."""
    return (
        change_log.drop("mencoes")
        .unionByName(
            deltas.select("dt", *_COUNTRY_KEY, F.col("mencoes").alias("delta"))
        )
        .groupBy("dt", *_COUNTRY_KEY)
        .agg(F.sum("delta").alias("delta"))
        .filter(F.col("delta") != 0)
        .withColumn(
            "mencoes",
            F.sum("delta").over(Window.partitionBy(*_COUNTRY_KEY).orderBy("dt")),
        )
    )
