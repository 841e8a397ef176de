"""Serving tables for the web page."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc_nulls_last,
    element_at,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)

from platewise.functions.fields import category_labels, round_score
from platewise.operators import aspects
from platewise.operators.aspect_reports import unpivot_aspects
from platewise.operators.catalog import filter_restaurants
from platewise.operators.recommender import LIST_LENGTH
from platewise.plans.joins import lookup
from platewise.plans.ranking import with_row_number, top_n
from platewise.plans.scratch import materialize
from platewise.plans.sizing import shared
from platewise.sources.schemas import ASPECTS, LOCATION

# Column names and order expected by the page. Features and scores are numbered in `ASPECTS` order.
PAGE_DETAILS = [
    "address",
    "business_id AS businessId",
    "name AS businessName",
    "categories",
    "city",
    *(f"'{aspect}' AS feature{number}" for number, aspect in enumerate(ASPECTS, 1)),
    "postal_code AS postalCode",
    "stars",
    "state",
]
PAGE_SCORES = [f"{aspect} AS score{number}" for number, aspect in enumerate(ASPECTS, 1)]


def best_rated_order() -> list:
    return [desc_nulls_last("stars"), "business_id"]


def _join_details(recommendations: DataFrame, details: DataFrame) -> DataFrame:
    pairs = recommendations.selectExpr(
        "user_id", "recommendation_business_id AS business_id"
    )
    return lookup(shared(pairs), details, "business_id")


def _business_details(businesses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner-join listings to profiles, replacing the listed rating with the profile's mean stars."""
    rated_profiles = profiles.withColumnRenamed("ave_stars", "stars")
    return businesses.drop("stars").join(rated_profiles, "business_id")


def recommendation_report(
    recommendations: DataFrame, businesses: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add details, aspect scores and a 1-based `id` ordered by user and mean stars.

    Recommendations without a listing or a profile are dropped. Only the keys are sorted and
    numbered; the wide columns are joined afterwards.
    """
    details = materialize(_business_details(businesses, profiles))
    keys = _join_details(recommendations, details.select("business_id", "stars"))
    ids = with_row_number(keys, [], ["user_id", *best_rated_order()], "id").drop(
        "stars"
    )
    report = lookup(ids, details, "business_id")
    return report.selectExpr("id", *PAGE_DETAILS, "user_id AS userId", *PAGE_SCORES)


def report_rows(
    recommendations: DataFrame, businesses: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the `recommendation_report` rows without `id`, avoiding a global sort."""
    enriched = _join_details(recommendations, _business_details(businesses, profiles))
    return enriched.selectExpr(*PAGE_DETAILS, "user_id AS userId", *PAGE_SCORES)


def _filter_requested_rows(requests: DataFrame, report: DataFrame) -> DataFrame:
    """Filter the report to users in `requests`. Per user, `best_rated_order` matches `id` order."""
    renamed = report.withColumnsRenamed(
        {"userId": "user_id", "businessId": "business_id", "businessName": "name"}
    )
    return renamed.join(requests.select("user_id").distinct(), "user_id", "left_semi")


def user_top_n(
    requests: DataFrame, report: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the top `n` report rows for each user in `requests`."""
    top_rows = top_n(
        _filter_requested_rows(requests, report), ["user_id"], best_rated_order(), n
    )
    return top_rows.select("user_id", "rank", "business_id", "name", "address", "stars")


def filter_by_cuisine(requests: DataFrame, report: DataFrame) -> DataFrame:
    """Return each request's report rows matching a selected cuisine, or all if none is selected."""
    distinct_requests = shared(
        requests.select("request_id", "user_id", "cuisines").distinct()
    )
    unfiltered = expr("cuisines IS NULL OR size(cuisines) = 0")
    matches = lookup(
        distinct_requests, _filter_requested_rows(distinct_requests, report), "user_id"
    ).filter(unfiltered | arrays_overlap("cuisines", category_labels()))
    rank = row_number().over(
        Window.partitionBy("request_id").orderBy(*best_rated_order())
    )
    return matches.select(
        "request_id", "user_id", rank.alias("rank"), "business_id", "name", "categories"
    )


def rank_by_aspect_interest(
    recommendations: DataFrame, reviews: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Rerank each user's recommendations by the aspects that the user mentions most.

    `fit` is the mean of a business's four aspect scores, weighted by the user's mention counts.
    Users with no mentions get equal weights.
    """
    positivity = materialize(
        aspects.review_positivity(reviews, lexicon, "user_id", "business_id", "stars")
    )
    mention_counts = positivity.groupBy("user_id").agg(
        array(*(F.sum(f"{aspect}_mentions") for aspect in ASPECTS)).alias("mentions")
    )
    interests = (
        f"if(array_max(mentions) > 0, mentions, array_repeat(1L, {len(ASPECTS)}))"
    )
    weighted_sum = " + ".join(
        f"interests[{i}] * {aspect}" for i, aspect in enumerate(ASPECTS)
    )
    main_aspect_index = "int(array_position(interests, array_max(interests)))"
    scored = (
        _join_details(recommendations, aspects.profile_from_positivity(positivity))
        .join(mention_counts, "user_id", "left")
        .withColumn("interests", expr(interests))
        .withColumn(
            "fit", expr(f"({weighted_sum}) / aggregate(interests, 0L, (a, b) -> a + b)")
        )
        .withColumn(
            "main_aspect", element_at(lit(list(ASPECTS)), expr(main_aspect_index))
        )
    )
    fit_window = Window.partitionBy("user_id").orderBy(
        round_score("fit").desc(), "business_id"
    )
    rank = row_number().over(fit_window).alias("rank")
    return scored.select("user_id", "business_id", rank, "fit", "main_aspect")


def aspect_histogram(businesses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return bar chart data: four rows per restaurant with a profile, one for each aspect."""
    restaurants = (
        filter_restaurants(businesses)
        .select("business_id", "name")
        .join(profiles, "business_id")
    )
    aspect_no = array_position(lit(list(ASPECTS)), col("aspect")).cast("int")
    return unpivot_aspects(restaurants, "business_id", "name").select(
        "business_id", "name", aspect_no.alias("aspect_no"), "aspect", "score"
    )


def restaurant_cards(
    businesses: DataFrame, reviews: DataFrame, profiles: DataFrame, top_words: DataFrame
) -> DataFrame:
    """Return details, nested `scores` and word cloud `words` per restaurant, reviewed or not."""
    review_counts = reviews.groupBy("business_id").agg(
        count_distinct("review_id").alias("review_count")
    )
    scores = profiles.select(
        "business_id", struct("ave_stars", *ASPECTS).alias("scores")
    )
    word_clouds = top_words.groupBy("business_id").agg(
        sort_array(collect_list(struct("rank", "word", "occurrences"))).alias("words")
    )
    return (
        filter_restaurants(businesses)
        .select("business_id", "name", "address", *LOCATION, "categories")
        .join(review_counts, "business_id", "left")
        .join(scores, "business_id", "left")
        .join(word_clouds, "business_id", "left")
        .fillna(0, ["review_count"])
        .withColumn("words", coalesce("words", array()))
    )
