"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airtime.queries import (
    analytics,
    captions,
    estimates,
    gold,
    ingestion,
    models,
    network,
    operations,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]
QUERY_GROUPS = (
    ingestion,
    captions,
    gold,
    analytics,
    operations,
    streams,
    network,
    estimates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query groups, keyed by name."""
    return {
        name: member
        for group in QUERY_GROUPS
        for name, member in vars(group).items()
        if inspect.isfunction(member)
        and member.__module__ == group.__name__
        and not name.startswith("_")
    }
