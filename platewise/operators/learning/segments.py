"""Segment restaurants by clustering their aspect scores."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, expr

from platewise.operators.catalog import filter_restaurants
from platewise.plans.joins import lookup
from platewise.plans.ranking import with_row_number
from platewise.plans.scratch import materialize
from platewise.sources.schemas import ASPECTS

MAX_STARTS = 20


def restaurant_segments(
    profiles: DataFrame, businesses: DataFrame, k: int = 5
) -> DataFrame:
    """Assign each scored restaurant a 1-based k-means `segment` and a `distance` to its centroid."""
    feature_columns = list(ASPECTS)
    scored = profiles.dropna().join(
        filter_restaurants(businesses), "business_id", "left_semi"
    )
    points = materialize(scored.select("business_id", *feature_columns))
    distinct_points = materialize(
        points.groupBy(feature_columns).count().sortWithinPartitions(feature_columns)
    )
    if distinct_points.count() <= k:
        segments = with_row_number(distinct_points, [], feature_columns, "segment")
    else:
        segments = _cluster(distinct_points, k)

    # There are at most k centroids, so they can be broadcast.
    centroids = segments.groupBy("segment").agg(
        *(
            expr(f"sum({name} * count) / sum(count) AS centre_{name}")
            for name in feature_columns
        )
    )
    squared_distance = " + ".join(
        f"pow({name} - centre_{name}, 2)" for name in feature_columns
    )
    assignments = segments.join(broadcast(centroids), "segment").selectExpr(
        *feature_columns,
        "int(segment) AS segment",
        f"sqrt({squared_distance}) AS distance",
    )
    return lookup(points, assignments, feature_columns).select(
        "business_id", *feature_columns, "segment", "distance"
    )


def _cluster(points: DataFrame, k: int) -> DataFrame:
    """Run weighted k-means, retrying with a new seed if any cluster is empty."""
    vectors = points.withColumn("features", array_to_vector(array(*ASPECTS)))
    for seed in range(MAX_STARTS):
        model = KMeans(k=k, seed=seed, weightCol="count", maxIter=100).fit(vectors)
        if all(model.summary.clusterSizes):
            clustered = model.transform(vectors)
            return clustered.select(
                *points.columns, (col("prediction") + 1).alias("segment")
            )
    raise ArithmeticError(f"no start out of {MAX_STARTS} gave {k} clusters")
