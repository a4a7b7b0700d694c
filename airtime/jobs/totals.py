"""Incrementally maintain the running mention totals and their daily change log from new Silver rows."""

import os
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.plans import ledger
from airtime.plans.copies import COPY_KEY, keep_latest_copy
from airtime.schemas import (
    MENTION_CHANGES,
    MENTION_LEDGER,
    MENTION_TOTALS,
    SILVER,
    WRITE_NUMBER_COLUMN,
)
from airtime.settings import Configuration
from airtime.sources.lake import Lake, Transaction

_LAST_DAY_KEY = "mentions added through"
_LAST_READ_SILVER_KEY = "silver as it was last read"


def add_day(lake: Lake, config: Configuration, day: date) -> None:
    """Update the totals from unprocessed Silver rows up to and including ``day``.

    Reads the days since the last run plus any newer writes, including late-arriving copies for earlier days. Counts
    from a replaced video are retracted even if it has no replacement rows. A full rewrite of Silver triggers a full
    re-read. This operation is idempotent.
    """
    snapshot = lake.snapshot()
    with lake.of(MENTION_TOTALS).transaction(f"add {day}") as txn:
        last_day = date.fromisoformat(txn.marks.get(_LAST_DAY_KEY, day.isoformat()))
        end_day = max(day, last_day)
        write_offset = len(
            os.path.commonprefix(
                [txn.marks.get(_LAST_READ_SILVER_KEY, []), snapshot.folders(SILVER)]
            )
        )
        txn.marks |= {
            _LAST_DAY_KEY: end_day.isoformat(),
            _LAST_READ_SILVER_KEY: snapshot.folders(SILVER),
        }

        is_new = (F.col("dt") <= end_day) & (
            (F.col("dt") > last_day) | (F.col(WRITE_NUMBER_COLUMN) >= write_offset)
        )
        segments = txn.stage(
            snapshot.drop_replaced(SILVER, snapshot.read_stored(SILVER).filter(is_new))
        )
        entries = txn.read(MENTION_LEDGER)
        tagged_entries = entries.withColumn(
            WRITE_NUMBER_COLUMN, F.lit(write_offset - 1)
        ).filter(F.lit(write_offset > 0))
        active_entries = snapshot.drop_replaced(SILVER, tagged_entries).drop(
            WRITE_NUMBER_COLUMN
        )
        new_entries = stage_ledger_updates(txn, active_entries, segments, config)
        stale_entries = entries.join(
            active_entries.select("video_id"), "video_id", "left_anti"
        )
        retractions = txn.stage(
            ledger.build_retractions(stale_entries, new_entries, end_day)
        )
        _record_deltas(
            txn,
            new_entries,
            new_entries.unionByName(retractions, allowMissingColumns=True),
        )


def add_days(lake: Lake, segments: DataFrame, config: Configuration) -> None:
    """Update the totals with complete video copies from an external, append-only Silver table and log daily changes.

    Already processed copies are ignored. Late-arriving copies correct the change log from their own date onwards.
    """
    with lake.of(MENTION_TOTALS).transaction("add days") as txn:
        new_entries = stage_ledger_updates(
            txn, txn.read(MENTION_LEDGER), segments, config
        )
        _record_deltas(txn, new_entries, new_entries)


def stage_ledger_updates(
    txn: Transaction, entries: DataFrame, segments: DataFrame, config: Configuration
) -> DataFrame:
    """Stage and return ledger entries for the complete Silver copies that are newer than the existing ``entries``."""
    matched_entries = entries.join(
        segments.select("video_id").distinct(), "video_id", "left_semi"
    )
    return txn.stage(
        ledger.find_superseding_entries(
            matched_entries, ledger.build_ledger_entries(segments, config)
        )
    )


def apply_deltas_to_totals(
    txn: Transaction, new_entries: DataFrame, changes: DataFrame
) -> None:
    """Apply ``changes`` to the totals. Each affected video keeps only its latest new ledger entry, if it has one."""
    latest_entries = keep_latest_copy(new_entries.select(*COPY_KEY, "counts"))
    txn.upsert(
        MENTION_LEDGER, latest_entries, keys=changes.select("video_id").distinct()
    )
    txn.overwrite(
        MENTION_TOTALS,
        ledger.apply_deltas(txn.read(MENTION_TOTALS), ledger.daily_deltas(changes)),
    )


def _record_deltas(
    txn: Transaction, new_entries: DataFrame, changes: DataFrame
) -> None:
    txn.overwrite(
        MENTION_CHANGES,
        ledger.change_log(txn.read(MENTION_CHANGES), ledger.daily_deltas(changes)),
    )
    apply_deltas_to_totals(txn, new_entries, changes)
