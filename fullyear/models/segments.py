"""Seasonal segmentation: k-means clustering of outlets by normalised monthly revenue."""

import math
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    struct,
    transform,
)

from fullyear.functions.periods import MONTHS_PER_YEAR
from fullyear.functions.vectors import (
    euclidean_distance,
    aggregate_elementwise,
    rescale_to_sum,
    mask_vector,
)
from fullyear.operators.estimates import (
    annualize,
    attach_profile,
    select_published_columns,
    series_summary,
)
from fullyear.operators.profile import seasonal_profile
from fullyear.operators.series import (
    calendar_year_series,
    outlet_coverage_window,
    revenue_vectors,
    filter_positive_revenue_months,
)
from fullyear.schemas import SERIES_KEY
from fullyear.settings import DEFAULTS, Settings
from fullyear.workspace import materialize

CLASS_FALLBACK_ID = -1

_CLUSTER_KEY = ["product_class", "cluster_id"]
_RESTARTS = 4
_SERIES_PER_TASK = 200_000
# A run has converged when no centroid moves further than this. Shapes have a monthly mean of 1.
_CONVERGENCE_TOLERANCE = 1e-7
# Round shapes before fitting so floating-point error does not make equal shapes distinct.
_SHAPE_DECIMALS = 9


class Clustering(NamedTuple):
    """Per-series assignments (`members`) and per-cluster `n_series`, `mean_shape` (`clusters`)."""

    members: DataFrame
    clusters: DataFrame


def cluster_shapes(
    panel: DataFrame, n_clusters: int = 4, seed: int = 0, max_passes: int = 2000
) -> Clustering:
    """Cluster each class's series that have sales in every calendar month and no other period.

    A series' shape is its monthly revenue divided by its mean, so clustering is scale-invariant.
    Initialisation (k-means||) and every iteration use all series. The best restart is kept.

    Raises:
        RuntimeError: If a run has not converged after `max_passes` iterations.
    """
    shapes = materialize(
        calendar_year_series(panel)
        .where(array_min("revenues") > 0)
        .select(*SERIES_KEY, rescale_to_sum("revenues", MONTHS_PER_YEAR).alias("shape"))
    )
    centroids = [
        (product_class, cluster_id, centroid)
        for product_class, n_series in shapes.groupBy("product_class").count().collect()
        for cluster_id, centroid in enumerate(
            _fit_centroids(
                _build_training_vectors(shapes, product_class, n_series),
                n_clusters,
                seed,
                max_passes,
            )
        )
    ]
    schema = "product_class string, cluster_id int, mean_shape array<double>"
    members = materialize(
        _assign_clusters(shapes, panel.sparkSession.createDataFrame(centroids, schema))
    )
    clusters = materialize(
        members.groupBy(*_CLUSTER_KEY).agg(
            count("*").alias("n_series"),
            aggregate_elementwise(avg, "shape").alias("mean_shape"),
        )
    )
    distance = euclidean_distance("shape", "mean_shape").alias("distance")
    members = members.join(broadcast(clusters), _CLUSTER_KEY).select(
        *SERIES_KEY, "cluster_id", distance
    )
    return Clustering(members, clusters)


def segment_profile_estimates(
    panel: DataFrame,
    settings: Settings = DEFAULTS,
    n_segments: int = 4,
    min_segment_size: int = 5,
    min_observed_months: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Estimate each series using the median profile of its seasonal segment.

    Segments are the clusters from `cluster_shapes` with at least `min_segment_size` members, and
    their profiles are computed from those members. Each series is assigned to the nearest segment
    based on its observed months. A series with fewer than `min_observed_months`, or in a class
    without segments, gets `segment_id` -1 and falls back to the class profile.
    """
    panel = materialize(panel)
    members, clusters = cluster_shapes(panel, n_segments, seed)
    shapes = (
        revenue_vectors(filter_positive_revenue_months(panel))
        .where(col("n_months") >= min_observed_months)
        .select(*SERIES_KEY, rescale_to_sum("revenues", MONTHS_PER_YEAR).alias("shape"))
    )
    eligible_clusters = clusters.where(col("n_series") >= min_segment_size)
    assigned = _assign_clusters(shapes, eligible_clusters, partial_year=True)

    def join_segments(assignments: DataFrame, how: str) -> DataFrame:
        segments = assignments.select(
            *SERIES_KEY, col("cluster_id").alias("segment_id")
        )
        return panel.join(segments, list(SERIES_KEY), how).fillna(
            {"segment_id": CLASS_FALLBACK_ID}
        )

    span = ["segment_id"]
    profiles = seasonal_profile(
        join_segments(members, "inner"), settings, span
    ).unionByName(
        seasonal_profile(panel, settings).withColumn(
            "segment_id", lit(CLASS_FALLBACK_ID)
        )
    )
    # Compute coverage over the whole outlet, even if its classes belong to different segments.
    weighted = outlet_coverage_window(
        attach_profile(join_segments(assigned, "left"), profiles, span)
    )
    estimates = select_published_columns(
        annualize(series_summary(weighted, span), settings), span
    )
    return estimates.select(
        *SERIES_KEY, *(name for name in estimates.columns if name not in SERIES_KEY)
    )


def _assign_clusters(
    shapes: DataFrame, clusters: DataFrame, partial_year: bool = False
) -> DataFrame:
    """Add the `cluster_id` of the nearest centroid, measured over each series' observed months."""

    def score_centroid(centroid: Column) -> Column:
        mean_shape = centroid["mean_shape"]
        if partial_year:
            mean_shape = rescale_to_sum(
                mask_vector(mean_shape, "shape"), MONTHS_PER_YEAR
            )
        distance = euclidean_distance("shape", mean_shape)
        return struct(
            distance.alias("distance"), centroid["cluster_id"].alias("cluster_id")
        )

    centroids = clusters.groupBy("product_class").agg(
        collect_list(struct("cluster_id", "mean_shape")).alias("centres")
    )
    return (
        shapes.join(broadcast(centroids), "product_class")
        .withColumn(
            "cluster_id", array_min(transform("centres", score_centroid))["cluster_id"]
        )
        .drop("centres")
    )


def _build_training_vectors(
    shapes: DataFrame, product_class: str, n_series: int
) -> DataFrame:
    """Build one class's vectors in a config-independent order so seeded runs are reproducible."""
    rounded = transform("shape", lambda value: F.round(value, _SHAPE_DECIMALS))
    return materialize(
        shapes.where(col("product_class") == product_class)
        .repartition(math.ceil(n_series / _SERIES_PER_TASK) + 1, "outlet_id")
        .sortWithinPartitions("outlet_id")
        .select(array_to_vector(rounded).alias("features"))
    )


def _fit_centroids(
    points: DataFrame, n_clusters: int, seed: int, max_passes: int
) -> list[list[float]]:
    distinct_points = points.distinct().take(n_clusters + 1)
    if len(distinct_points) <= n_clusters:
        return sorted(row.features.tolist() for row in distinct_points)

    def fit_kmeans(restart: int) -> KMeansModel:
        options = {
            "maxIter": max_passes,
            "tol": _CONVERGENCE_TOLERANCE,
            "seed": seed * _RESTARTS + restart,
        }
        model = KMeans(k=n_clusters, **options).fit(points)
        if model.summary.numIter >= max_passes:
            raise RuntimeError(
                f"The clusters have not settled after {max_passes} passes"
            )
        return model

    with ThreadPoolExecutor(_RESTARTS) as pool:
        best_model = min(
            pool.map(fit_kmeans, range(_RESTARTS)),
            key=lambda model: model.summary.trainingCost,
        )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
