"""Latent-factor models of users and businesses, fitted by alternating least squares (ALS)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log1p,
)

from platewise import settings
from platewise.operators import ratings
from platewise.operators.catalog import locations
from platewise.operators.learning import MIDDLE_STARS
from platewise.operators.learning.least_squares import factorise
from platewise.operators.ratings import VISIT_KEY
from platewise.operators.recommender import LIST_LENGTH
from platewise.plans.concurrency import run_concurrently
from platewise.plans.joins import lookup
from platewise.plans.matching import match_in_city, pack_column_blocks, with_positions
from platewise.plans.scratch import materialize, materialize_with
from platewise.plans.sizing import shared
from platewise.sources.schemas import LOCATION


@dataclass(frozen=True)
class FactorModel:
    """A global mean, plus a `bias` and a vector of `factors` for each user and business."""

    mean: float
    users: DataFrame
    businesses: DataFrame

    def save(self, path: str) -> None:
        spark = self.users.sparkSession
        global_mean = spark.range(1, numPartitions=1).select(
            lit(self.mean).alias("mean")
        )
        run_concurrently(
            spark,
            lambda: global_mean.write.parquet(f"{path}/overall"),
            lambda: self.users.write.parquet(f"{path}/users"),
            lambda: self.businesses.write.parquet(f"{path}/businesses"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        global_mean, users, businesses = (
            spark.read.parquet(f"{path}/{subdir}")
            for subdir in ("overall", "users", "businesses")
        )
        return cls(global_mean.first()["mean"], users, businesses)


def fit_stars(
    training: DataFrame, penalty: float = 4.0, bias_iterations: int = 2, rank: int = 4
) -> FactorModel:
    """Fit regularized biases to (user, business, stars) rows, then fit factors to the residuals."""
    training, stats = materialize_with(
        training.select(*VISIT_KEY, "stars"), mean=avg("stars")
    )
    mean = stats["mean"] or MIDDLE_STARS
    centered = training.select(*VISIT_KEY, (col("stars") - mean).alias("rating"))

    def fit_biases(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(
            (F.sum("rating") / (count("*") + penalty)).alias("bias")
        )

    def subtract_biases(df: DataFrame, biases: DataFrame) -> DataFrame:
        return lookup(df, biases, biases.columns[0]).selectExpr(
            *VISIT_KEY, "rating - bias AS rating"
        )

    partial_residuals = centered
    for _ in range(bias_iterations):
        businesses = materialize(fit_biases(partial_residuals, "business_id"))
        users = materialize(
            fit_biases(subtract_biases(centered, businesses), "user_id")
        )
        partial_residuals = subtract_biases(centered, users)
    residuals = subtract_biases(shared(partial_residuals), businesses)
    observations = residuals.selectExpr(*VISIT_KEY, "1D AS weight", "rating AS target")
    user_factors, item_factors = factorise(observations, rank, penalty=0.3, sweeps=4)
    return FactorModel(
        mean,
        users.join(user_factors, "user_id"),
        businesses.join(item_factors, "business_id"),
    )


def predict_stars(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Add `predicted_stars`, clipped to [1, 5]. Unseen ids get zero bias and zero factors."""
    users = model.users.selectExpr("user_id", "bias AS generosity", "factors AS taste")
    businesses = model.businesses.selectExpr(
        "business_id", "bias AS quality", "factors AS traits"
    )
    joined = lookup(shared(pairs), users, "user_id", "left")
    joined = lookup(shared(joined), businesses, "business_id", "left")
    dot_product = "aggregate(zip_with(taste, traits, (a, b) -> double(a) * b), 0D, (a, b) -> a + b)"
    offset = expr(
        f"coalesce(generosity, 0) + coalesce(quality, 0) + coalesce({dot_product}, 0)"
    )
    stars = greatest(lit(1.0), least(lit(5.0), model.mean + offset))
    return joined.select(*pairs.columns, stars.alias("predicted_stars"))


def fit_visits(
    reviews: DataFrame, rank: int = 16, popularity_weight: float = 0.02
) -> FactorModel:
    """Fit implicit-feedback factors to visit counts (Hu, Koren and Volinsky, ICDM 2008).

    A business's bias is a weak popularity prior that drives ranking when factors give little signal.
    """
    visits = materialize(
        ratings.rating_matrix(reviews).selectExpr(*VISIT_KEY, "log1p(n) AS rating")
    )
    users = visits.select("user_id", lit(0.0).alias("bias")).distinct()
    prior = popularity_weight * log1p(count("*"))
    businesses = visits.groupBy("business_id").agg(prior.alias("bias"))
    observations = visits.selectExpr(
        *VISIT_KEY, "10 * rating AS weight", "1 + 10 * rating AS target"
    )
    user_factors, item_factors = factorise(
        observations, rank, penalty=0.1, sweeps=4, unseen_as_zero=True
    )
    return FactorModel(
        0.0,
        users.join(user_factors, "user_id"),
        businesses.join(item_factors, "business_id"),
    )


def recommend(
    model: FactorModel, reviews: DataFrame, businesses: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top `k` unvisited businesses in each user's home city."""
    homes = ratings.home_location(ratings.location_counts(reviews, businesses))
    is_oversized = col("home_rows") > settings.LONG_HISTORY.of(homes)
    homes = homes.select("user_id", *LOCATION, "home_rows")
    homes, stats = materialize_with(homes, oversized=count_if(is_oversized))
    candidates = with_positions(locations(businesses)).join(
        model.businesses, "business_id"
    )
    candidates = materialize(candidates)

    # Treat the business bias as an extra factor with a weight of 1 for every user.
    user_factors = homes.join(model.users, "user_id").selectExpr(
        *homes.columns, "posexplode(array_append(factors, 1D)) AS (feature, weight)"
    )
    visits = shared(ratings.rating_matrix(reviews).select(VISIT_KEY))
    visits = lookup(
        visits, candidates.select("business_id", *LOCATION, "position"), "business_id"
    )
    visited = lookup(shared(visits), homes, ["user_id", *LOCATION]).selectExpr(
        *homes.columns, "-1 AS feature", "1D AS weight", "position AS own_position"
    )
    user_weights = user_factors.unionByName(visited, allowMissingColumns=True)
    item_factors = candidates.selectExpr(
        *LOCATION,
        "position",
        "posexplode(array_append(factors, bias)) AS (feature, value)",
    )
    matches = match_in_city(
        user_weights.withColumnRenamed("user_id", "subject").withColumn(
            "subject_norm", lit(1.0)
        ),
        pack_column_blocks(item_factors, ["feature"]),
        candidates.select(
            *LOCATION, "business_id", "position", lit(1.0).alias("target_norm")
        ),
        k,
        oversized=is_oversized if stats["oversized"] else None,
    )
    return matches.selectExpr("subject AS user_id", "rank", "business_id", "score")
