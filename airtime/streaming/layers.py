"""Streams that maintain Silver, the control table and the mention totals.

Their state grows with the lake, so it is stored in date-partitioned lake tables. Spark's state store only tracks which
partitions each micro-batch needs to read.
"""

from pyspark.sql import DataFrame

from airtime.functions.times import utc_day
from airtime.jobs.silver import log_tracks, store_tracks
from airtime.jobs.totals import apply_deltas_to_totals, stage_ledger_updates
from airtime.plans.captions import clean_and_validate, select_preferred_captures, usable
from airtime.plans.channels import with_domain
from airtime.plans.state import apply_changes
from airtime.schemas import (
    BRONZE_CAPTURES,
    CHANGE_LOG,
    MENTION_LEDGER,
    STATE,
    TRACK_LOG,
)
from airtime.settings import Configuration
from airtime.sources.lake import Lake, Transaction
from airtime.streaming.sink import LakeStream, with_history

_STATE_START_KEY = "state stream began after"


def silver_stream(
    lake: Lake, captures_df: DataFrame, config: Configuration
) -> LakeStream:
    """Append captures to Bronze, and upsert a video into Silver when a new capture outranks all its previous ones."""

    def process_batch(
        txn: Transaction, batch_df: DataFrame, history_df: DataFrame
    ) -> None:
        new_df = txn.stage(txn.unseen(BRONZE_CAPTURES, batch_df, "fetched_at"))
        txn.append(BRONZE_CAPTURES, new_df)

        ranking_cols = ["video_id", "capture_id", "lang", "fetched_at"]
        candidates_df = usable(new_df, config.settings).select(*ranking_cols)
        preferred_df = select_preferred_captures(
            candidates_df.union(history_df.select(*ranking_cols)), config.settings
        )
        new_preferred_df = new_df.join(preferred_df, "capture_id", "left_semi").join(
            history_df, "capture_id", "left_anti"
        )
        tracks_df = txn.stage(
            with_domain(clean_and_validate(new_preferred_df), config.channels)
        )
        store_tracks(txn, tracks_df)
        log_tracks(txn, tracks_df)

    return with_history(
        lake,
        "captures",
        captures_df.withColumn("dt", utc_day("fetched_at")),
        TRACK_LOG,
        process_batch,
    )


def state_stream(lake: Lake, changes_df: DataFrame) -> LakeStream:
    """Maintain the control table as if all changes had arrived in event-time order.

    A late change can alter the effect of subsequent ones, so each video in a micro-batch is rebuilt by starting from
    its row at stream start and replaying all its changes since then.
    """

    def process_batch(
        txn: Transaction, batch_df: DataFrame, history_df: DataFrame
    ) -> None:
        initial_snapshot = lake.snapshot(
            txn.marks.setdefault(_STATE_START_KEY, txn.version - 1)
        )
        new_df = txn.stage(
            batch_df.dropDuplicates(["change_id"]).join(
                history_df, "change_id", "left_anti"
            )
        )
        replay_df = history_df.join(
            initial_snapshot.read(CHANGE_LOG), "change_id", "left_anti"
        )
        txn.append(CHANGE_LOG, new_df)
        txn.upsert(
            STATE,
            apply_changes(initial_snapshot.read(STATE), new_df.unionByName(replay_df)),
        )

    return with_history(
        lake,
        "state_changes",
        changes_df.withColumn("dt", utc_day("changed_at")),
        CHANGE_LOG,
        process_batch,
    )


def mention_stream(
    lake: Lake, segments_df: DataFrame, config: Configuration
) -> LakeStream:
    """Incrementally update mention totals from Silver copies. Each copy must arrive complete, but in any order."""

    def process_batch(
        txn: Transaction, batch_df: DataFrame, ledger_df: DataFrame
    ) -> None:
        updates = stage_ledger_updates(txn, ledger_df, batch_df, config)
        apply_deltas_to_totals(txn, updates, updates)

    return with_history(
        lake, "silver_copies", segments_df, MENTION_LEDGER, process_batch
    )
