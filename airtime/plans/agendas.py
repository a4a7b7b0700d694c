"""Channel agendas: profiles of how each channel's mentions are distributed across countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.operators.neighbours import find_nearest_neighbours

MIN_MENTIONS = 20
NUM_NEIGHBOURS = 5
SIMILARITY_TOLERANCE = 0.05
NEIGHBOUR_ACCURACY = 0.98


def channel_agendas(
    video_mentions: DataFrame, min_mentions: int = MIN_MENTIONS
) -> DataFrame:
    """Return each channel's total mentions across all domains and a map of their ``counts`` by country.

    Channels with fewer than ``min_mentions`` mentions are excluded.
    """
    return (
        video_mentions.groupBy("channel_id", "pais")
        .agg(F.sum("mencoes").alias("mencoes"))
        .groupBy("channel_id")
        .agg(
            F.sum("mencoes").alias("mencoes"),
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("pais", "mencoes")))
            ).alias("counts"),
        )
        .filter(F.col("mencoes") >= min_mentions)
    )


def find_similar_channels(
    profiles: DataFrame, num_neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return each channel's approximate nearest neighbours by cosine similarity of their profiles."""
    vectors = profiles.selectExpr(
        "channel_id AS id",
        "map_keys(counts) AS features",
        "map_values(counts) AS weights",
    )
    return find_nearest_neighbours(
        vectors, num_neighbours, SIMILARITY_TOLERANCE, NEIGHBOUR_ACCURACY
    ).selectExpr(
        "id AS channel_id",
        "position",
        "neighbour_id",
        "least(similarity, 1D) AS similarity",
    )
