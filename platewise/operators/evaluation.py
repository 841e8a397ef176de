"""Ranking quality and coverage metrics for recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
)

from platewise.functions.fields import parse_review_date
from platewise.operators.catalog import locations
from platewise.operators.ratings import VISIT_KEY, usable_ratings
from platewise.operators.recommender import LIST_LENGTH, Recommender
from platewise.sources.schemas import LOCATION


def split_by_day(reviews: DataFrame, cutoff_date: str) -> tuple[DataFrame, DataFrame]:
    """Split reviews into those before the cutoff and those on or after it. Drop invalid dates."""
    is_before_cutoff = parse_review_date() < lit(cutoff_date).cast("date")
    return reviews.filter(is_before_cutoff), reviews.filter(~is_before_cutoff)


def holdout_metrics(
    reviews: DataFrame,
    businesses: DataFrame,
    cutoff_date: str,
    max_k: int = LIST_LENGTH,
) -> DataFrame:
    """Compute hit rate, precision, recall and NDCG on a temporal train/test split.

    Returns one row per list length `k`, averaged over users who have a home city in the training
    set and rate a previously unvisited business in the test set.
    """
    train, test = split_by_day(usable_ratings(reviews), cutoff_date)
    recommender = Recommender(train, businesses)
    user_hits = (
        test.select(VISIT_KEY)
        .distinct()
        .join(recommender.model.visits, VISIT_KEY, "left_anti")
        .join(recommender.candidates(max_k), VISIT_KEY, "left")
        .groupBy("user_id")
        .agg(count("*").alias("targets"), collect_list("rank").alias("hit_ranks"))
        .join(recommender.markets(), "user_id", "left_semi")
    )

    def dcg_sql(ranks: str) -> str:
        return f"aggregate({ranks}, 0D, (total, rank) -> total + 1 / log2(rank + 1))"

    metrics = (
        user_hits.withColumn("k", explode(sequence(lit(1), lit(max_k))))
        .withColumn("hits", expr("filter(hit_ranks, rank -> rank <= k)"))
        .groupBy("k")
        .agg(
            count("*").alias("user_count"),
            expr("avg(int(size(hits) > 0)) AS hit_rate"),
            expr("avg(size(hits) / k) AS mean_precision"),
            expr("avg(size(hits) / targets) AS mean_recall"),
            expr(
                f"avg({dcg_sql('hits')} / {dcg_sql('sequence(1, least(k, targets))')}) AS mean_ndcg"
            ),
        )
    )
    k_values = reviews.sparkSession.range(1, max_k + 1).selectExpr("int(id) AS k")
    return k_values.join(metrics, "k", "left").fillna(0, ["user_count"])


def coverage(
    reviews: DataFrame, businesses: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute the user coverage and catalog coverage of the recommendations for each city."""
    recommender = Recommender(reviews, businesses)
    # Every served user has one row at rank 1, and every user with a full list has one at rank k.
    business_stats = (
        recommender.candidates(k)
        .groupBy(*LOCATION, "business_id")
        .agg(
            count("*").alias("users"),
            count_if(col("rank") == 1).alias("first"),
            count_if(col("rank") == k).alias("last"),
        )
    )
    city_stats = business_stats.groupBy(LOCATION).agg(
        F.sum("first").alias("served_users"),
        F.sum("last").alias("full_users"),
        count("*").alias("recommended_businesses"),
        expr("min(struct(-users, business_id)).business_id AS top_business_id"),
        expr("max(users) / sum(first) AS top_share"),
    )
    business_counts = (
        locations(businesses).groupBy(LOCATION).agg(count("*").alias("business_count"))
    )
    resident_counts = (
        recommender.markets().groupBy(LOCATION).agg(count("*").alias("resident_count"))
    )
    return (
        business_counts.join(resident_counts, LOCATION, "left")
        .join(city_stats, LOCATION, "left")
        .fillna(
            0,
            ["resident_count", "served_users", "full_users", "recommended_businesses"],
        )
    )
