"""The user-by-business rating matrix and the aggregates derived directly from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    sort_array,
)

from platewise.functions.fields import location_rollup_columns
from platewise.operators.catalog import locations
from platewise.plans.joins import lookup
from platewise.plans.ranking import with_row_number, page_number, top_n
from platewise.sources.schemas import LOCATION

VISIT_KEY = ["user_id", "business_id"]
RATING_COLUMNS = [*VISIT_KEY, "stars"]
USERS_PER_PAGE = 500
# 2^14 registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def usable_ratings(reviews: DataFrame) -> DataFrame:
    return reviews.filter(
        "user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL"
    )


def rating_matrix(reviews: DataFrame) -> DataFrame:
    """Return the rating count (`n`) and `star_sum` per user and business, including duplicates."""
    totals = count("*").alias("n"), F.sum("stars").alias("star_sum")
    return usable_ratings(reviews).groupBy(VISIT_KEY).agg(*totals)


def item_rating_summary(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each business's rating statistics alongside its listed stars and review count."""
    metric_cols = ["rating_count", "star_sum", "low_count", "high_count"]
    per_user = (
        usable_ratings(reviews)
        .groupBy(VISIT_KEY)
        .agg(
            count("*").alias("rating_count"),
            F.sum("stars").alias("star_sum"),
            expr("count_if(stars <= 2) AS low_count"),
            expr("count_if(stars >= 4) AS high_count"),
        )
    )
    per_business = per_user.groupBy("business_id").agg(
        count("*").alias("reviewer_count"),
        *(F.sum(name).alias(name) for name in metric_cols),
    )
    listings = businesses.selectExpr(
        "business_id", "true AS listed", "stars", "review_count"
    )
    return (
        per_business.join(listings, "business_id", "full")
        .fillna(0, ["reviewer_count", *metric_cols])
        .selectExpr(
            "business_id",
            "listed IS NOT NULL AS listed",
            "rating_count",
            "reviewer_count",
            "try_divide(star_sum, rating_count) AS mean_stars",
            "low_count",
            "high_count",
            "stars AS listed_stars",
            "review_count AS listed_review_count",
        )
    )


def location_counts(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Count ratings (`n`) per user and city. `reviews` may be a streaming DataFrame."""
    located = lookup(usable_ratings(reviews), locations(businesses), "business_id")
    return located.groupBy("user_id", *LOCATION).agg(count("*").alias("n"))


def location_order() -> Column:
    """Return the sort key for a user's `location_counts`: most ratings first, then by name."""
    return expr("struct(-n AS fewer, city || state AS name, city, state)")


def home_location(counts: DataFrame) -> DataFrame:
    """Return each user's home city, the one with the most ratings in their `location_counts`."""
    per_user = counts.groupBy("user_id").agg(
        F.min(location_order()).alias("home"),
        F.max("n").alias("home_rows"),
        F.sum("n").alias("located_rows"),
        count("*").alias("location_count"),
    )
    return per_user.select(
        "user_id",
        "home.city",
        "home.state",
        "home_rows",
        "located_rows",
        "location_count",
    )


def second_location(counts: DataFrame) -> DataFrame:
    """Return each user's second-ranked city by rating count, if there is one."""
    ranked = top_n(counts, ["user_id"], [location_order()], 2)
    return ranked.filter("rank = 2").select("user_id", *LOCATION)


def user_history(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Build one serving-store record per user with a home city, listing all visited businesses.

    Ids are deduplicated before collection, so the list is no larger than the record requires. Jobs
    that process histories use `rating_matrix`, which holds the same visits as rows.
    """
    homes = home_location(location_counts(reviews, businesses))
    visits = usable_ratings(reviews).select(VISIT_KEY).distinct()
    histories = visits.groupBy("user_id").agg(
        count("*").alias("visited_count"),
        array_join(sort_array(collect_list("business_id")), ",").alias("visited"),
    )
    return homes.select("user_id", *LOCATION).join(histories, "user_id")


def item_reviewers(reviews: DataFrame, page_size: int = USERS_PER_PAGE) -> DataFrame:
    """Build serving-store records of each business's reviewers and their ratings.

    `ratings` lists `user:n:star_sum` entries ordered by user id and paginated by `page_size`.
    """
    numbered = with_row_number(
        rating_matrix(reviews), ["business_id"], ["user_id"], "place"
    )
    entry_sql = "struct(place, concat_ws(':', user_id, n, star_sum) AS text)"
    return numbered.groupBy("business_id", page_number("place", page_size)).agg(
        count("*").alias("reviewer_count"),
        expr(f"array_join(sort_array(collect_list({entry_sql})).text, ',') AS ratings"),
    )


def approx_reviewer_counts(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Estimate distinct users per city, per state and overall with HyperLogLog sketches.

    Sketches are built once per city, then merged for the higher rollup levels.
    """
    visits = reviews.filter("user_id IS NOT NULL").select(VISIT_KEY)
    city_sketches = (
        lookup(visits, locations(businesses), "business_id")
        .groupBy(LOCATION)
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
        )
    )
    estimate = hll_sketch_estimate(hll_union_agg("users"))
    return (
        city_sketches.rollup("state", "city")
        .agg(F.sum("n").alias("row_count"), estimate.alias("reviewers"))
        .select(*location_rollup_columns(), "row_count", "reviewers")
    )
