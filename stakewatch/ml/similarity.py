"""Behavioural customer segmentation and nearest-neighbour lookalikes of flagged customers."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.functions.columns import named_columns
from stakewatch.ml.scaling import standardise_features
from stakewatch.ml.splits import SEED
from stakewatch.operators.lineage import checkpoint
from stakewatch.operators.neighbours import nearest_neighbours
from stakewatch.schemas import LABEL, MODEL_FEATURES

_MAX_KMEANS_ATTEMPTS = 10
_MOST_STEPS = 10_000
# Each iteration is a Spark job, so the overhead of smaller tasks outweighs the added parallelism.
_ROWS_PER_TASK = 25_000


def _fit_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means on weighted, distinct points, retrying with a new seed if a cluster is empty."""
    for attempt in range(_MAX_KMEANS_ATTEMPTS):
        # With extreme outliers an initialisation step may add only one centre, so run k steps.
        model = KMeans(
            k=num_segments,
            initSteps=num_segments,
            weightCol="weight",
            predictionCol="segment",
            maxIter=_MOST_STEPS,
            tol=1e-4,
            seed=SEED + attempt,
        ).fit(points)
        if model.summary.numIter >= _MOST_STEPS:
            raise RuntimeError(f"k-means has not settled after {_MOST_STEPS} steps.")
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_KMEANS_ATTEMPTS} starts."
    )


def _with_segment(customers: DataFrame, num_segments: int) -> DataFrame:
    """Add ``segment``. Vectors are deduplicated and weighted by frequency before clustering."""
    features = array_to_vector("vector").alias("features")
    vector_counts = customers.groupBy("vector").agg(*named_columns(weight="count(*)"))
    points = checkpoint(vector_counts.select("*", features))
    num_points = points.count()
    if num_points <= num_segments:
        assignments = points.selectExpr(
            "vector", "row_number() OVER (ORDER BY vector) - 1 AS segment"
        )
        return customers.join(F.broadcast(assignments), "vector")
    model = _fit_kmeans(points.coalesce(1 + num_points // _ROWS_PER_TASK), num_segments)
    return model.transform(customers.select("*", features))


def behaviour_segments(labelled: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each customer's k-means segment and centroid distance, using standardised features."""
    segmented = _with_segment(standardise_features(labelled), num_segments)
    dims = range(len(MODEL_FEATURES))
    centroid_expr = f"array({', '.join(f'avg(vector[{dim}])' for dim in dims)})"
    squared_distance = " + ".join(
        f"pow(vector[{dim}] - centre[{dim}], 2)" for dim in dims
    )
    centroids = F.broadcast(
        segmented.groupBy("segment").agg(*named_columns(centre=centroid_expr))
    )
    return segmented.join(centroids, "segment").selectExpr(
        "customer_id", LABEL, "segment", f"sqrt({squared_distance}) AS distance"
    )


def flagged_lookalikes(labelled: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each flagged customer's nearest unflagged neighbours, using standardised features."""
    customers = standardise_features(labelled).withColumnRenamed("customer_id", "id")
    flagged, unflagged = (
        customers.filter(f"{LABEL} = {label}").drop(LABEL) for label in (1, 0)
    )
    return nearest_neighbours(flagged, unflagged, num_neighbours).toDF(
        "customer_id", "neighbour_rank", "neighbour_id", "distance"
    )
