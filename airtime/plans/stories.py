"""Group each channel's videos into story threads linked by shared country pairs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.times import to_micros, time_bucket
from airtime.operators.components import connected_components
from airtime.operators.joins import salted_join
from airtime.operators.sequences import sessionize
from airtime.plans.coverage import PAIR_KEY, with_publication_date
from airtime.sources.scratch import materialize

MAX_GAP = timedelta(hours=72)


def build_story_threads(
    video_pairs: DataFrame, state: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Assign videos to threads. Two videos of a channel are linked if they share a country pair within ``max_gap``.

    To avoid a pairwise self-join, videos with the same channel, pair and time bucket of width ``max_gap`` are collapsed
    into one graph node, since they are always linked. Edges connect nodes that share a video or a session. A channel's
    node count is bounded by the date range and the country list, regardless of how many videos it has.
    """

    def build_node_id(timestamp_col: str) -> Column:
        return F.concat_ws(
            "|", "channel_id", time_bucket(timestamp_col, max_gap), *PAIR_KEY
        )

    video_columns = ["video_id", "channel_id", "published_at"]
    dated = with_publication_date(video_pairs.filter("pais_a != pais_b"), state)
    video_nodes = materialize(
        dated.select(
            *video_columns, *PAIR_KEY, build_node_id("published_at").alias("node")
        ).withColumn("first_node", F.min("node").over(Window.partitionBy("video_id")))
    )
    sessions = sessionize(
        video_nodes, ["channel_id", *PAIR_KEY], "published_at", to_micros(max_gap)
    )
    video_edges = (
        video_nodes.filter("node != first_node").select("node", "first_node").distinct()
    )
    edges = video_edges.union(
        sessions.select(build_node_id("first_at"), build_node_id("session_start"))
    ).toDF("a", "b")

    videos = video_nodes.filter("node = first_node").select(*video_columns, "node")
    thread_window = Window.partitionBy("component")
    aggregates = {
        "thread_id": (F.min, F.min("video_id")),
        "thread_videos": (F.sum, F.count("*")),
        "thread_start": (F.min, F.min("published_at")),
        "thread_end": (F.max, F.max("published_at")),
    }
    threads = (
        videos.groupBy("node")
        .agg(*(node_agg.alias(name) for name, (_, node_agg) in aggregates.items()))
        .join(connected_components(edges), "node")
        .select(
            "node",
            *(
                combine(name).over(thread_window).alias(name)
                for name, (combine, _) in aggregates.items()
            )
        )
    )
    return salted_join(videos, threads, ["node"], F.col("video_id")).select(
        "video_id", "channel_id", *aggregates
    )
