"""Clustering factor vectors with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Clustering has converged once at most this fraction of rows is closer to another segment's centroid.
MAX_MISASSIGNED_FRACTION = 0.01


def segment_vectors(
    df: DataFrame, length: int, n_segments: int, seed: int
) -> DataFrame:
    """Cluster rows by ``features`` and add a 0-based ``segment``. ``df`` must be stored or checkpointed.

    Spark ML's k-means provides the initial centroids. It may stop early or leave a segment empty, so iteration
    continues until few rows are misassigned and as many segments are populated as the distinct vectors allow.
    """
    if df.isEmpty():
        return df.withColumn("segment", F.lit(0).cast("long"))
    points = df.select(array_to_vector("features").alias("features"))
    # The default solver can fail when there are fewer distinct points than segments.
    model = KMeans(k=n_segments, seed=seed, maxIter=25, tol=1e-3, solver="row").fit(
        points
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        segmented = df.withColumn("segment", _nearest_centroid(centroids)["segment"])
        centroids = [
            row.mean
            for row in segment_means(segmented, length).orderBy("segment").collect()
        ]
        assignments = segmented.select(
            "segment", "features", _nearest_centroid(centroids).alias("nearest")
        )
        misassigned_fraction, (max_distance, farthest_point) = assignments.agg(
            F.avg((F.col("segment") != F.col("nearest.segment")).cast("int")),
            F.max(F.struct("nearest.distance", "features")),
        ).first()
        if len(centroids) < n_segments and max_distance > 0:
            centroids.append(farthest_point)
        elif misassigned_fraction <= MAX_MISASSIGNED_FRACTION:
            return segmented


def segment_means(segmented: DataFrame, length: int) -> DataFrame:
    """Return the size ``n_users`` and the ``mean`` vector of each ``segment``."""
    mean = F.array(*(F.avg(F.col("features")[i]).cast("float") for i in range(length)))
    return segmented.groupBy("segment").agg(
        F.count("*").alias("n_users"), mean.alias("mean")
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's ``segment``."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow(features[{i}] - ({value!r}D), 2)" for i, value in enumerate(centroid)
        )
        candidates.append(f"struct({distance} AS distance, {segment}L AS segment)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")
