"""Segmentation with k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, lit, stddev_pop

from balancete.session import materialize_observed, run_concurrently

# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3
MAX_ITERATIONS = 50
TOLERANCE = 0.01

_EPSILON = 1e-12


def assign_segments(
    df: DataFrame, features: Sequence[Column], num_segments: int
) -> DataFrame:
    """Add a zero-based `segment` by running k-means on the standardised non-null `features`."""
    df, stats = materialize_observed(
        df,
        count=count("*"),
        **{f"mean_{index}": avg(feature) for index, feature in enumerate(features)},
        **{
            f"spread_{index}": stddev_pop(feature)
            for index, feature in enumerate(features)
        },
    )
    scaled_features = [
        (feature - stats[f"mean_{index}"]) / stats[f"spread_{index}"]
        for index, feature in enumerate(features)
        if stats["count"] and stats[f"spread_{index}"] > _EPSILON
    ]
    if not scaled_features or num_segments == 1:
        return df.withColumn("segment", lit(0))

    points = df.withColumn("features", array_to_vector(array(*scaled_features)))
    options = {"k": num_segments, "maxIter": MAX_ITERATIONS, "tol": TOLERANCE}
    estimators = [
        KMeans(seed=seed, predictionCol="segment", **options)
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        df.sparkSession, *[partial(kmeans.fit, points) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).select(*df.columns, "segment")
