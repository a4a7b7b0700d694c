"""Merge worker state changes into the control table and recover lost control tables."""

from pyspark.sql import DataFrame

from airtime.functions.times import utc_day
from airtime.plans.feeds import video_metadata
from airtime.plans.recovery import recover_state, recover_watermarks
from airtime.plans.state import apply_changes
from airtime.schemas import CHANGE_LOG, SILVER, STATE, WATERMARKS
from airtime.settings import DEFAULT_SETTINGS, Settings
from airtime.sources.lake import Lake


def merge_state(lake: Lake, changes: DataFrame) -> None:
    """Upsert unprocessed changes into the state table, logging them in the same commit so none is applied twice."""
    with lake.transaction("merge state") as txn:
        new_changes = txn.stage(txn.unseen(CHANGE_LOG, changes, "changed_at"))
        txn.append(CHANGE_LOG, new_changes.withColumn("dt", utc_day("changed_at")))
        txn.upsert(STATE, apply_changes(txn.read(STATE), new_changes))


def recover_control(
    lake: Lake,
    resources: DataFrame,
    captures: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Rebuild the state and watermark tables from Silver so that later cycles do not re-ingest everything."""
    with lake.transaction("recover control tables") as txn:
        txn.overwrite(
            STATE,
            recover_state(
                txn.read(SILVER), video_metadata(resources), captures, settings
            ),
        )
        txn.overwrite(WATERMARKS, recover_watermarks(txn.read(STATE)))
