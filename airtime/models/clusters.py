"""K-means clustering of channels by their distribution of country mentions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.sources.scratch import materialize

DEFAULT_NUM_CLUSTERS = 6
_NUM_INITS = 2
_MAX_INITS = 20


def cluster_channels(
    agendas: DataFrame, countries: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Run k-means on mention shares and return each channel's ``cluster`` and ``distance`` from its centroid."""
    country_names = countries.agg(F.sort_array(F.collect_list("pais"))).scalar()
    shares_expr = (
        "transform(axes, pais -> coalesce(counts[pais], 0) / mencoes) AS shares"
    )
    profiles = materialize(
        agendas.withColumn("axes", country_names).selectExpr(
            "channel_id", "mencoes", shares_expr
        )
    )
    clustered = _assign_clusters(
        profiles.withColumn("features", array_to_vector("shares")), num_clusters
    )
    centroids = clustered.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    distance_expr = "sqrt(aggregate(zip_with(shares, mean, (x, y) -> pow(x - y, 2)), 0D, (x, y) -> x + y)) AS distance"
    return clustered.join(centroids, "cluster").selectExpr(
        "channel_id", "mencoes", "cluster", distance_expr
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Assign clusters using the lowest-cost of several k-means runs that leave no cluster empty.

    If there are at most ``num_clusters`` distinct profiles, each gets its own cluster.
    """
    distinct_shares = sorted(
        row.shares
        for row in profiles.select("shares").distinct().take(num_clusters + 1)
    )
    if len(distinct_shares) <= num_clusters:
        position = F.array_position(
            F.lit(distinct_shares).cast("array<array<double>>"), F.col("shares")
        )
        return profiles.withColumn("cluster", (position - 1).cast("int"))
    models = []
    for seed in range(_MAX_INITS):
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster"
        ).fit(profiles)
        if all(model.summary.clusterSizes):
            models.append(model)
        if len(models) == _NUM_INITS:
            break
    if not models:
        raise ValueError(f"The channels do not fall into {num_clusters} clusters.")
    return min(models, key=lambda model: model.summary.trainingCost).transform(profiles)
