"""Detect block episodes: periods in which the platform blocked caption requests.

Episodes span all channels, so Spark's session windows would process them under a single key in a single task. Instead,
blocked captures are logged, and the episodes a micro-batch may affect are recomputed from the log in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.times import HOUR, to_micros
from airtime.operators.sequences import session_slot, sessionize
from airtime.schemas import BLOCK_EPISODES, BLOCKED_CAPTURES
from airtime.sources.lake import Lake, Transaction
from airtime.streaming.sink import LakeStream

BLOCKED = "blocked"
MAX_EPISODE_GAP = HOUR


def build_episodes(blocked_df: DataFrame) -> DataFrame:
    """Sessionize deduplicated blocked captures into episodes, with capture, video and channel counts."""
    slots_df = sessionize(blocked_df, [], "fetched_at", to_micros(MAX_EPISODE_GAP))
    return (
        blocked_df.select("*", session_slot("fetched_at", to_micros(MAX_EPISODE_GAP)))
        .join(slots_df, "slot")
        .groupBy(F.col("session_start").alias("started_at"))
        .agg(
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("captures"),
            F.count_distinct("video_id").alias("videos"),
            F.count_distinct("channel_id").alias("channels"),
        )
    )


def block_episodes(lake: Lake, captures_df: DataFrame) -> LakeStream:
    """Maintain the block episodes table. A late capture may extend an episode or merge two."""
    blocked_df = captures_df.filter(F.col("error") == BLOCKED).select(
        *BLOCKED_CAPTURES.columns
    )
    return LakeStream(
        lake.of(BLOCK_EPISODES), BLOCK_EPISODES.name, blocked_df, _update_episodes
    )


def _update_episodes(change: Transaction, batch: DataFrame) -> None:
    new_df = change.stage(change.unseen(BLOCKED_CAPTURES, batch, "fetched_at"))
    earliest_micros = new_df.agg(F.unix_micros(F.min("fetched_at"))).first()[0]
    if earliest_micros is None:
        return
    unaffected_df = change.read(BLOCK_EPISODES).filter(
        F.unix_micros("ended_at") < earliest_micros - to_micros(MAX_EPISODE_GAP)
    )
    cutoff_micros = unaffected_df.agg(F.unix_micros(F.max("ended_at"))).first()[0]
    replay_df = change.read(BLOCKED_CAPTURES)
    if cutoff_micros is not None:
        replay_df = replay_df.filter(
            F.col("fetched_at") > F.timestamp_micros(F.lit(cutoff_micros))
        )
    change.append(BLOCKED_CAPTURES, new_df)
    change.overwrite(
        BLOCK_EPISODES,
        unaffected_df.unionByName(build_episodes(new_df.unionByName(replay_df))),
    )
