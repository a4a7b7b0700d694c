"""Cache Silver text-matching results for reuse across jobs in the same run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.jobs.gold import lake_coverage
from airtime.plans.copies import get_copy_key, keep_latest_copy
from airtime.plans.coverage import Coverage
from airtime.plans.gate import match_copy_terms
from airtime.schemas import SILVER, WRITE_NUMBER_COLUMN
from airtime.settings import Configuration
from airtime.sources.lake import Snapshot
from airtime.sources.scratch import Materializer, materialize


class CoverageCache:
    """Cached ``lake_coverage`` for sequential jobs. Gate results and counts are computed once per Silver write.

    Data files are immutable, so if a snapshot only adds writes, only their text is scanned. Any other snapshot, or a
    different configuration, triggers a full scan. Results are stored in the shared checkpoint directory, not in the
    lake, until the application ends.
    """

    def __init__(self):
        self._config: Configuration | None = None
        self._folders: list[str] = []
        self._latest: Coverage | None = None

    def __call__(self, tables: Snapshot, config: Configuration) -> Coverage:
        folders = tables.folders(SILVER)
        num_cached_writes = len(self._folders)
        if config is not self._config or folders[:num_cached_writes] != self._folders:
            coverage = lake_coverage(tables, config).with_stored_gate()
            self._latest = _MaterializedCoverage(coverage, coverage.video_pairs)
        elif len(folders) > num_cached_writes:
            self._latest = _update_coverage(self._latest, tables, num_cached_writes)
        self._config, self._folders = config, folders
        return self._latest


class _MaterializedCoverage(Coverage):
    """A ``Coverage`` whose gate results and ``video_pairs`` are both materialized."""

    def __init__(self, coverage: Coverage, video_pairs: DataFrame):
        super().__init__(
            coverage.silver, coverage.channels, coverage.countries, coverage.gate
        )
        self.video_pairs = materialize(video_pairs)

    def with_stored_gate(self, materializer: Materializer = materialize) -> Coverage:
        return self


def _update_coverage(
    cached: Coverage, tables: Snapshot, num_cached_writes: int
) -> Coverage:
    """Incrementally update coverage computed from the snapshot's first ``num_cached_writes`` Silver writes.

    A write replaces either all older copies of a video or none, so a copy dropped from the gate never reappears.
    """
    silver = tables.read_stored(SILVER)
    channels = cached.channels
    countries = cached.countries
    new_rows = silver.filter(F.col(WRITE_NUMBER_COLUMN) >= num_cached_writes)
    copy_key = get_copy_key(silver)
    copies = cached.gate.unionByName(
        match_copy_terms(new_rows, channels), allowMissingColumns=True
    )
    gate = keep_latest_copy(tables.drop_replaced(SILVER, copies))
    coverage = Coverage(silver, channels, countries, gate).with_stored_gate()
    retained_pairs = cached.video_pairs.join(
        coverage.passing.select(*copy_key), copy_key, "left_semi"
    )
    delta = Coverage(
        new_rows,
        channels,
        countries,
        coverage.gate.filter(F.col(WRITE_NUMBER_COLUMN) >= num_cached_writes),
    )
    return _MaterializedCoverage(
        coverage, retained_pairs.unionByName(delta.video_pairs)
    )
