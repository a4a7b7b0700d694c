"""Simulate alternative polling intervals against each channel's publication history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.numbers import zero_if_null
from airtime.functions.times import DAY, MINUTE, SECOND, floor_div, to_micros, utc_day
from airtime.operators.joins import join_lookup
from airtime.operators.ranking import top_per_group
from airtime.plans.channels import active_channels
from airtime.sources.scratch import materialize

INTERVALS_MIN = (30, 60, 720)
ENTRIES_PER_POLL = 10


def simulate_polling_intervals(
    channels: DataFrame,
    metadata: DataFrame,
    intervals: tuple[int, ...] = INTERVALS_MIN,
    poll_size: int = ENTRIES_PER_POLL,
) -> DataFrame:
    """Compute videos fetched (``taken``) and missed (``lost``), mean wait and quota ``units`` per active channel and interval.

    Cycles run at multiples of the interval, and each sees the videos published since the previous cycle. It fetches
    the newest ones, up to the channel's per-cycle limit and ``poll_size``; the watermark then advances past the rest.
    Each cycle costs one quota unit, plus one more if it fetches any videos.
    """
    published = materialize(
        metadata.filter("published_at IS NOT NULL").select("channel_id", "published_at")
    )
    span_days = published.agg(
        zero_if_null(
            F.datediff(utc_day(F.max("published_at")), utc_day(F.min("published_at")))
            + 1
        )
    )
    exploded_intervals = F.explode(F.lit(list(intervals))).alias("interval_min")
    interval_us = F.col("interval_min").cast("bigint") * to_micros(MINUTE)
    published_us = F.unix_micros("published_at")
    candidates = published.select("*", exploded_intervals).withColumns(
        {
            "cycle": floor_div(published_us, interval_us),
            "wait": interval_us - F.pmod(published_us, interval_us),
        }
    )
    keys = ["channel_id", "interval_min"]
    limits = active_channels(channels).select("channel_id", "max_videos_por_ciclo")
    fetch_stats = (
        join_lookup(
            top_per_group(candidates, [*keys, "cycle"], ["wait"], poll_size),
            limits,
            "channel_id",
            spread="cycle",
        )
        .filter("position <= max_videos_por_ciclo")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("taken"),
            F.count_if(F.col("position") == 1).alias("busy"),
            F.avg("wait").alias("wait"),
        )
    )
    span_minutes = F.lit(span_days.first()[0] * (DAY // MINUTE))
    return (
        limits.join(
            published.groupBy("channel_id").agg(F.count("*").alias("videos")),
            "channel_id",
            "left",
        )
        .select("*", exploded_intervals)
        .join(fetch_stats, keys, "left")
        .fillna(0, ["videos", "taken", "busy"])
        .select(
            *keys,
            "videos",
            "taken",
            (F.col("videos") - F.col("taken")).alias("lost"),
            F.col("busy").alias("busy_cycles"),
            (F.col("wait") / to_micros(SECOND)).alias("mean_wait_seconds"),
            (F.col("busy") + floor_div(span_minutes, F.col("interval_min"))).alias(
                "units"
            ),
        )
    )
