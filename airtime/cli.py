"""Run Airtime's jobs, streams and reports."""

import argparse
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime import schemas
from airtime.jobs import (
    briefing,
    bronze,
    cycle,
    dashboards,
    gold,
    imports,
    rebuild,
    silver,
    state,
    totals,
)
from airtime.models.video_scores import VideoScorer
from airtime.plans.estimates import reach_between
from airtime.plans.feeds import video_metadata
from airtime.plans.monitoring import status_summary
from airtime.queries import models
from airtime.queries.catalog import all_queries
from airtime.session import create_cluster_session, create_local_session
from airtime.settings import Configuration
from airtime.sources.config_file import read_configuration
from airtime.sources.imported import ImportedFolder
from airtime.sources.lake import Lake
from airtime.sources.responses import ResponseFolder
from airtime.sources.tables import DataFolder
from airtime.streaming.catalog import STREAMS
from airtime.streaming.landing import import_report, landing_import


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_SCHEMA_OBJECTS = (*vars(schemas).values(), *schemas.LANDED_TABLES.values())
_TABLES = {
    table.name: table for table in _SCHEMA_OBJECTS if isinstance(table, schemas.Table)
}
_TRAINERS = {
    "on-topic": models.gate_prediction,
    "no-caption": models.caption_failure_prediction,
}
_SOURCE_READERS = {
    "parquet": DataFolder,
    "json": partial(DataFolder, format="json"),
    "responses": ResponseFolder,
    "imported": ImportedFolder,
}
_ARGUMENTS = {
    "--lake": {"required": True, "help": "the lake's root folder"},
    "--data": {
        "required": True,
        "help": "the folder of input tables, each named <table>.<format>",
    },
    "--format": {
        "default": "parquet",
        "choices": _SOURCE_READERS,
        "help": "'responses' is JSON as the platform sends it, and 'imported' a lake that import-landing fills",
    },
    "--headings": {
        "action": "store_true",
        "help": "give the columns their display names",
    },
    "--config": {
        "help": "a YAML or JSON file of channels and settings, in place of the tables in --data"
    },
    "--as-of": {
        "type": _parse_timestamp,
        "help": "an ISO 8601 time, in UTC unless it has a zone (default: now)",
    },
    "--channels": {
        "nargs": "+",
        "metavar": "ID",
        "help": "only these channels (default: all)",
    },
    "--due": {
        "action": "store_true",
        "help": "leave out the channels whose interval has not passed yet",
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files in one micro-batch (default: all that have landed)",
    },
    "--day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "a day of ingestion, such as 2025-03-02",
    },
    "--weeks": {
        "type": date.fromisoformat,
        "nargs": 2,
        "required": True,
        "help": "the first and the last Monday",
    },
    "--dominio": {"help": "one domain (default: all)"},
    "--every": {
        "help": "keep running and look for new files at this interval, such as '5 minutes'"
    },
    "--model": {"required": True, "help": "the model's folder"},
    "--version": {"type": int, "help": "a commit of the lake (default: the latest)"},
    "--out": {
        "help": "write whole results as Parquet under this folder, instead of showing their first rows"
    },
    "query": {
        "choices": all_queries(),
        "metavar": "QUERY",
        "help": "one of those that 'airtime queries' lists",
    },
    "stream": {"choices": STREAMS},
    "table": {
        "choices": _TABLES,
        "metavar": "TABLE",
        "help": "such as gold_mentions, quarantine or lineage",
    },
    "target": {"choices": _TRAINERS},
}
# A trailing "?" marks an argument as optional.
_CONFIG_ARGS = ("--data?", "--format", "--config")
_JOB_ARGS = ("--lake", "--data", "--format", "--config")
_MAX_DISPLAY_ROWS = 40
_COMMANDS: dict[str, tuple[Callable, tuple[str, ...]]] = {}


@dataclass
class _CommandContext:
    """A command's parsed arguments and the resources lazily created from them."""

    args: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        cores = self.args.local
        return SparkSession.getActiveSession() or (
            create_local_session(cores) if cores else create_cluster_session()
        )

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.args.lake)

    @cached_property
    def data(self) -> DataFolder:
        if not self.args.data:
            raise SystemExit("Give --data, or --lake together with --config.")
        return _SOURCE_READERS[self.args.format](
            self.spark, self.args.data, files_per_batch=self.args.files_per_batch
        )

    @cached_property
    def config(self) -> Configuration:
        return (
            read_configuration(self.spark, self.args.config)
            if self.args.config
            else self.data.configuration()
        )

    @cached_property
    def as_of(self) -> datetime:
        return self.args.as_of or datetime.now(UTC)

    def deliver(self, **results: DataFrame) -> None:
        for name, df in results.items():
            output_df = dashboards.with_display_names(df) if self.args.headings else df
            if self.args.out:
                output_df.write.parquet(f"{self.args.out}/{name}.parquet")
            else:
                print(name)
                output_df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _command(name: str, *arguments: str) -> Callable:
    def register(handler: Callable[[_CommandContext], None]) -> Callable:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_command("import", "--lake", "--data", "--format")
def _import(call: _CommandContext) -> None:
    """Bootstrap a lake from existing Silver and control tables."""
    print(
        "Imported:",
        ", ".join(table.name for table in imports.import_tables(call.lake, call.data))
        or "nothing",
    )


@_command("import-landing", "--lake", "--data", "--out")
def _import_landing(call: _CommandContext) -> None:
    """Import new JSON files under <table>.json/dt=<day>/ into typed tables and reconcile line counts."""
    landing_import(call.lake, call.args.data).catch_up()
    call.deliver(landing_import=import_report(call.lake).orderBy("source", "dt"))


@_command("recover", *_JOB_ARGS)
def _recover(call: _CommandContext) -> None:
    """Rebuild lost control tables from Silver, video metadata and raw captions."""
    resources = call.data.read(schemas.VIDEO_RESOURCES)
    captures = call.data.read(schemas.TRANSCRIPTS)
    state.recover_control(call.lake, resources, captures, call.config.settings)
    _status(call)


@_command("cycle", *_JOB_ARGS, "--as-of", "--channels", "--due")
def _cycle(call: _CommandContext) -> None:
    """Run one ingestion cycle for the active channels."""
    run = cycle.run_due_cycles if call.args.due else cycle.run_cycle
    channel_filter = (
        F.col("channel_id").isin(call.args.channels) if call.args.channels else None
    )
    if not run(call.lake, call.data, call.config, call.as_of, channel_filter):
        print("None of the channels needs a cycle at that time.")
    _status(call)


@_command("stream", "stream", *_JOB_ARGS, "--every", "--files-per-batch")
def _stream(call: _CommandContext) -> None:
    """Run a stream until all available data is processed, or continuously with --every."""
    stream = STREAMS[call.args.stream](call.lake, call.data, call.config)
    if call.args.every:
        stream.start(call.args.every).awaitTermination()
    else:
        stream.catch_up()


@_command("load-bronze", "--lake", "--data", "--format", "--out")
def _load_bronze(call: _CommandContext) -> None:
    """Load new caption files from the archive into Bronze."""
    call.deliver(
        bronze_load=bronze.load_bronze(
            call.lake, call.data.read(schemas.TRANSCRIPT_FILES)
        )
    )


@_command("build-silver", *_JOB_ARGS)
def _build_silver(call: _CommandContext) -> None:
    """Rebuild Silver from the landed captions, overwriting existing data."""
    silver.build_silver(call.lake, call.data.read(schemas.TRANSCRIPTS), call.config)


@_command("upsert-silver", *_JOB_ARGS, "--as-of")
def _upsert_silver(call: _CommandContext) -> None:
    """Upsert all landed captions into Silver, ignoring feeds and watermarks."""
    silver.upsert_silver(
        call.lake, call.data.read(schemas.TRANSCRIPTS), call.config, call.as_of
    )


@_command("compact-silver", "--lake")
def _compact_silver(call: _CommandContext) -> None:
    """Compact Silver, keeping only the current copy of each video."""
    silver.compact_silver(call.lake)


@_command("merge-state", "--lake", "--data", "--format")
def _merge_state(call: _CommandContext) -> None:
    """Merge new worker state changes into the control table."""
    state.merge_state(call.lake, call.data.read(schemas.STATE_CHANGES))
    _status(call)


@_command("refresh-gold", *_JOB_ARGS, "--dominio", "--out")
def _refresh_gold(call: _CommandContext) -> None:
    """Recompute and publish both Gold tables."""
    call.deliver(
        gold_refresh=gold.refresh_gold(call.lake, call.config, call.args.dominio)
    )


@_command("refresh-reach", *_JOB_ARGS)
def _refresh_reach(call: _CommandContext) -> None:
    """Recompute the weekly sketches of distinct videos and channels that mention each country."""
    gold.refresh_reach(call.lake, call.config)


@_command("reach", "--lake", "--weeks", "--out")
def _reach(call: _CommandContext) -> None:
    """Estimate distinct videos and channels per country over a range of weeks, using the stored sketches."""
    call.deliver(
        reach=reach_between(call.lake.read(schemas.WEEKLY_REACH), *call.args.weeks)
    )


@_command("add-day", *_JOB_ARGS, "--day")
def _add_day(call: _CommandContext) -> None:
    """Update the running mention totals from Silver through --day, including corrections to earlier days."""
    totals.add_day(call.lake, call.config, call.args.day)


@_command("rebuild", *_JOB_ARGS)
def _rebuild(call: _CommandContext) -> None:
    """Rebuild Bronze, Silver and Gold from the archive of caption files."""
    rebuild.rebuild_lake(
        call.lake, call.data.read(schemas.TRANSCRIPT_FILES), call.config
    )
    call.deliver(lineage=call.lake.read(schemas.LINEAGE))


@_command("status", "--lake")
def _status(call: _CommandContext) -> None:
    """Show video counts by status (read-only)."""
    call.deliver(
        status_summary=status_summary(call.lake.read(schemas.STATE)).orderBy("status")
    )


@_command("analytics-page", *_JOB_ARGS, "--headings", "--out")
def _analytics_page(call: _CommandContext) -> None:
    """Show or export the analytics dashboard's headline metrics and panels."""
    call.deliver(**vars(dashboards.build_analytics_page(call.lake, call.config)))


@_command("operations-page", "--lake", "--as-of", "--headings", "--out")
def _operations_page(call: _CommandContext) -> None:
    """Show or export the operations dashboard's headline metrics and panels."""
    call.deliver(**vars(dashboards.build_operations_page(call.lake, call.as_of)))


@_command("table", "table", "--lake", "--version", "--out")
def _table(call: _CommandContext) -> None:
    """Show or export one of the lake's tables."""
    table = _TABLES[call.args.table]
    call.deliver(
        **{table.name: call.lake.of(table).snapshot(call.args.version).read(table)}
    )


@_command("queries")
def _queries(_: _CommandContext) -> None:
    """List the named queries."""
    print(
        "\n".join(f"{name:28}{query.__doc__}" for name, query in all_queries().items())
    )


@_command("briefing", "--lake", *_CONFIG_ARGS, "--version", "--out")
def _briefing(call: _CommandContext) -> None:
    """Report country exposure, leading blocs and the context of country mentions from a lake."""
    report = briefing.build_briefing(call.lake, call.config, call.args.version)
    call.deliver(
        **{query_name: getattr(report, query_name) for query_name in briefing.QUESTIONS}
    )


@_command("query", "query", "--lake?", *_CONFIG_ARGS, "--out")
def _query(call: _CommandContext) -> None:
    """Run a named query against a folder of Parquet tables, or a briefing query against a lake."""
    name = call.args.query
    if not call.args.lake:
        call.deliver(**{name: all_queries()[name](call.spark, call.data.root)})
    elif name in briefing.QUESTIONS:
        call.deliver(
            **{name: getattr(briefing.build_briefing(call.lake, call.config), name)}
        )
    else:
        raise SystemExit(
            f"A lake answers these queries: {', '.join(briefing.QUESTIONS)}."
        )


@_command("train", "target", "--data", "--model", "--as-of", "--out")
def _train(call: _CommandContext) -> None:
    """Train a scoring model on videos published before --as-of, save it, and backtest it on later videos."""
    call.deliver(
        backtest=_TRAINERS[call.args.target](
            call.spark, call.args.data, call.as_of, call.args.model
        )
    )


@_command("score", "--data", "--format", "--model", "--out")
def _score(call: _CommandContext) -> None:
    """Use a saved model to score every video that has metadata."""
    metadata = video_metadata(call.data.read(schemas.VIDEO_RESOURCES))
    call.deliver(
        scores=VideoScorer.load(call.args.model)
        .score(metadata)
        .select("video_id", "title", "score")
    )


def main(argv: list[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="airtime", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine and not on a cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(
            run=handler, out=None, headings=False, files_per_batch=None
        )
        for argument in arguments:
            flag = argument.removesuffix("?")
            subparser.add_argument(
                flag,
                **_ARGUMENTS[flag] | ({} if flag == argument else {"required": False}),
            )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("airtime").setLevel(logging.INFO)
    args.run(_CommandContext(args))
