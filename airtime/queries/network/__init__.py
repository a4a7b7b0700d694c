"""Graph queries over countries and videos linked by co-occurring mentions."""

from pyspark.sql import DataFrame, SparkSession

from airtime.plans import network, stories
from airtime.plans.gold import cooccurrence
from airtime.queries.support import coverage, read
from airtime.schemas import STATE


def country_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's centrality in its domain's co-occurrence graph."""
    return network.country_centrality(cooccurrence(coverage(spark, data_dir)))


def bloc_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer blocs for unassigned countries from the countries they co-occur with."""
    views = coverage(spark, data_dir)
    return network.infer_blocs(cooccurrence(views), views.countries)


def country_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the country co-occurrence graph."""
    views = coverage(spark, data_dir)
    return network.country_communities(cooccurrence(views), views.countries)


def country_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of three or four countries that frequently co-occur in videos."""
    return network.frequent_country_sets(coverage(spark, data_dir).video_mentions)


def story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each channel's videos into story threads linked by shared country pairs."""
    return stories.build_story_threads(
        coverage(spark, data_dir).video_pairs, read(spark, data_dir, STATE)
    )
