"""Channel configuration defaults and lookups.

The table grows with the deployment, so lookups broadcast it only if it is small and use a salted join otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.operators.joins import is_small, join_lookup
from airtime.settings import (
    DEFAULT_ACTION_TERMS,
    DEFAULT_INTERVAL_MIN,
    DEFAULT_VIDEOS_PER_CYCLE,
    UNKNOWN_DOMAIN,
)

_DEFAULT_TERMS_SQL = f"array({', '.join(map(repr, DEFAULT_ACTION_TERMS))})"
_TERMS_SQL = f"if(size(vocabulario) > 0, array_except(vocabulario, array('', NULL)), {_DEFAULT_TERMS_SQL})"


def active_channels(channels: DataFrame) -> DataFrame:
    """Return channels that are not disabled, with defaults for a missing polling interval or per-cycle video limit."""
    defaults = {
        "intervalo_min": DEFAULT_INTERVAL_MIN,
        "max_videos_por_ciclo": DEFAULT_VIDEOS_PER_CYCLE,
    }
    return channels.filter("ativo IS NOT FALSE").fillna(defaults)


def interval_minutes() -> Column:
    """Return a channel's polling interval, falling back to the default if it is null or below one minute."""
    return (
        F.when(F.col("intervalo_min") >= 1, F.col("intervalo_min"))
        .otherwise(DEFAULT_INTERVAL_MIN)
        .cast("bigint")
    )


def channel_terms(channels: DataFrame) -> DataFrame:
    """Return each channel's distinct, non-empty action ``terms``, or the defaults for a null or empty vocabulary."""
    return channels.selectExpr("channel_id", f"{_TERMS_SQL} AS terms")


def prepare_term_lookup(
    segments: DataFrame, channels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the segments tagged with a ``vocabulary`` ID, and a lookup of the ``termo`` values to search per ID.

    If the channel table is too large to broadcast, the join is skipped and every segment is searched for all terms.
    Callers must therefore still filter the matches against ``with_terms`` after aggregating them.
    """
    vocabularies = channel_terms(channels).selectExpr(
        "*", "xxhash64(terms) AS vocabulary"
    )
    vocabulary_ids = vocabularies.select("channel_id", "vocabulary")
    if is_small(vocabulary_ids):
        segments = segments.join(
            F.broadcast(vocabulary_ids), "channel_id", "left"
        ).fillna({"vocabulary": 0})
    else:
        segments, vocabularies = (
            df.withColumn("vocabulary", F.expr("0L")) for df in (segments, vocabularies)
        )
    defaults = channels.sparkSession.sql(
        f"SELECT 0L AS vocabulary, explode({_DEFAULT_TERMS_SQL}) AS termo"
    )
    return segments, defaults.union(
        vocabularies.selectExpr("vocabulary", "explode_outer(terms)")
    )


def with_terms(
    df: DataFrame, channels: DataFrame, spread: str = "video_id"
) -> DataFrame:
    """Add the action ``terms`` of each row's channel, even if it is disabled. Unknown channels get the defaults."""
    return join_lookup(
        df, channel_terms(channels), "channel_id", "left", spread
    ).withColumn("terms", F.expr(f"coalesce(terms, {_DEFAULT_TERMS_SQL})"))


def with_domain(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Add the ``dominio`` of each row's channel."""
    domains = channels.select("channel_id", "dominio")
    return join_lookup(df, domains, "channel_id", "left").fillna(
        {"dominio": UNKNOWN_DOMAIN}
    )
