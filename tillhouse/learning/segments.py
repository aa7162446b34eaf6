"""Invoice segmentation by price, quantity and rating.

Uses standard k-means with fixed initial centroids and a fixed number of iterations, so segment numbers
are deterministic across runs. MLlib's k-means does not accept initial centroids.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    expr,
    lit,
    log,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from tillhouse.functions.literals import collection_literal
from tillhouse.sources.scratch import materialise

NUM_SEGMENTS = 5
KMEANS_ITERATIONS = 10

_FEATURE_COLUMNS = ("log_price", "log_quantity", "rating")

Point = Sequence[float]


def segment_invoices(
    staging: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    iterations: int = KMEANS_ITERATIONS,
) -> DataFrame:
    """Return each invoice's 1-based `segment` and its `distance` to that segment's centroid.

    Refunds and invoices without a valid price or rating are excluded. Centroids are initialised from the
    invoices with the smallest ids. Each iteration is a single scan that collects one row per centroid.
    """
    points = materialise(_standardise_features(staging))
    centroids = [
        tuple(row)
        for row in points.orderBy("invoice_id")
        .select(*_FEATURE_COLUMNS)
        .take(num_segments)
    ]
    if not centroids:
        return _assign_nearest_centroid(points, [(0.0,) * len(_FEATURE_COLUMNS)]).drop(
            *_FEATURE_COLUMNS
        )
    for _ in range(iterations):
        means = (
            _assign_nearest_centroid(points, centroids)
            .groupBy("segment")
            .avg(*_FEATURE_COLUMNS)
            .collect()
        )
        updated_centroids = {segment: mean for segment, *mean in means}
        centroids = [
            updated_centroids.get(segment, centroid)
            for segment, centroid in enumerate(centroids, start=1)
        ]
    return _assign_nearest_centroid(points, centroids).drop(*_FEATURE_COLUMNS)


def _standardise_features(staging: DataFrame) -> DataFrame:
    points = staging.filter(
        (col("unit_price") > 0) & (col("quantity") > 0) & col("rating").between(1, 10)
    ).select(
        "invoice_id",
        log("unit_price").alias("log_price"),
        log("quantity").alias("log_quantity"),
        col("rating").cast("double"),
    )
    stats = points.agg(
        *[
            struct(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
            for name in _FEATURE_COLUMNS
        ]
    ).first()
    return points.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(_FEATURE_COLUMNS, stats)
        }
    )


def _assign_nearest_centroid(
    points: DataFrame, centroids: Sequence[Point]
) -> DataFrame:
    """Assign each point to its nearest centroid, breaking ties by lowest segment number."""
    squared_distances = [
        expr(
            " + ".join(
                f"pow({name} - centres[{centroid_idx}][{dim}], 2)"
                for dim, name in enumerate(_FEATURE_COLUMNS)
            )
        )
        for centroid_idx in range(len(centroids))
    ]
    with_centroids = points.withColumn(
        "centres", collection_literal(list(centroids), "array<array<double>>")
    )
    with_distances = with_centroids.withColumn("squares", array(*squared_distances))
    min_squared_distance = array_min("squares")
    nearest = array_position("squares", min_squared_distance).cast("int")
    return with_distances.select(
        *points.columns,
        nearest.alias("segment"),
        sqrt(min_squared_distance).alias("distance"),
    )
