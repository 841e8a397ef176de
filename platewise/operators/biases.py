"""Estimate user and business rating biases to separate business quality from rater leniency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from platewise.functions.fields import has_valid_stars
from platewise.operators.ratings import VISIT_KEY, rating_matrix, usable_ratings
from platewise.plans.joins import lookup
from platewise.plans.scratch import materialize, materialize_with
from platewise.plans.solver import solve_through_users


def valid_ratings(reviews: DataFrame) -> DataFrame:
    """Return deduplicated ratings that have a user, a business and 1 to 5 stars."""
    valid_reviews = usable_ratings(reviews).filter(has_valid_stars())
    return valid_reviews.select("review_id", *VISIT_KEY, "stars").distinct()


def rating_biases(
    reviews: DataFrame, penalty: float = 5.0, tolerance: float = 1e-7
) -> DataFrame:
    """Fit user and business biases by ridge regression and add each to the global mean rating.

    Given the business biases, a user's bias has a closed form. Substituting it leaves a linear
    system over businesses only, which is diagonally dominant by a margin of `penalty`.
    Residuals below `penalty * tolerance` therefore bound the error of every bias by `tolerance`.
    """
    matrix, metrics = materialize_with(
        rating_matrix(valid_ratings(reviews)), mean=expr("sum(star_sum) / sum(n)")
    )
    global_mean = metrics["mean"] or 0.0
    matrix = matrix.withColumn("excess", col("star_sum") - global_mean * col("n"))
    user_terms = matrix.groupBy("user_id").agg(
        (1 / (F.sum("n") + penalty)).alias("coupling"),
        F.sum("excess").alias("user_excess"),
    )
    edges = materialize(lookup(matrix, user_terms, "user_id"))
    equations = edges.groupBy("business_id").agg(
        F.sum("n").alias("review_count"),
        (F.sum("n") + penalty).alias("diagonal"),
        expr("sum(excess - n * coupling * user_excess) AS target"),
        lit(penalty * tolerance).alias("tolerance"),
    )
    business_biases = solve_through_users(edges, equations)

    user_biases = (
        lookup(edges, business_biases.select("business_id", "x"), "business_id")
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("review_count"),
            expr("sum((excess - n * x) * coupling) AS x"),
        )
    )

    def to_adjusted_stars(biases: DataFrame, entity_type: str) -> DataFrame:
        return biases.select(
            lit(entity_type).alias("kind"),
            col(f"{entity_type}_id").alias("entity_id"),
            "review_count",
            (global_mean + col("x")).alias("adjusted_stars"),
        )

    return to_adjusted_stars(user_biases, "user").unionByName(
        to_adjusted_stars(business_biases, "business")
    )
