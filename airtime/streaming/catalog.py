"""Registry of stream factories by name, each wired to its source tables."""

from collections.abc import Callable

from airtime.schemas import FEED_PAGES, RUNS, SILVER, STATE_CHANGES, TRANSCRIPTS
from airtime.settings import Configuration
from airtime.sources.lake import Lake
from airtime.sources.tables import DataFolder
from airtime.streaming import aggregates, episodes, layers
from airtime.streaming.service import ingestion_service
from airtime.streaming.sink import LakeStream

STREAMS: dict[str, Callable[[Lake, DataFolder, Configuration], LakeStream]] = {
    "ingestion": ingestion_service,
    "silver": lambda lake, data, config: layers.silver_stream(
        lake, data.stream(TRANSCRIPTS), config
    ),
    "state": lambda lake, data, _: layers.state_stream(
        lake, data.stream(STATE_CHANGES)
    ),
    "mentions": lambda lake, data, config: layers.mention_stream(
        lake, data.stream(SILVER), config
    ),
    "daily-ingestions": lambda lake, data, _: aggregates.daily_ingestions(
        lake, data.stream(STATE_CHANGES)
    ),
    "run-counters": lambda lake, data, _: aggregates.run_counters(
        lake, data.stream(RUNS)
    ),
    "new-videos": lambda lake, data, _: aggregates.video_registry(
        lake, data.stream(FEED_PAGES)
    ),
    "caption-wait": lambda lake, data, config: aggregates.caption_availability(
        lake, data.stream(FEED_PAGES), data.stream(TRANSCRIPTS), config.settings
    ),
    "exposure-windows": lambda lake, data, config: aggregates.exposure_windows(
        lake, data.stream(TRANSCRIPTS), config.countries, config.settings
    ),
    "block-episodes": lambda lake, data, _: episodes.block_episodes(
        lake, data.stream(TRANSCRIPTS)
    ),
}
