"""Queries that run a stream over all available input in the data folder and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from airtime import schemas
from airtime.queries.support import create_empty_lake, create_seeded_lake
from airtime.schemas import (
    CHANNELS,
    COUNTRIES,
    FEED_PAGES,
    RUNS,
    SILVER,
    STATE,
    STATE_CHANGES,
    TRANSCRIPTS,
    Table,
)
from airtime.settings import Configuration
from airtime.sources.tables import DataFolder
from airtime.streaming import aggregates, episodes, layers
