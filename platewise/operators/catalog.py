"""Filter restaurants and their reviews, and summarize business listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    substring,
    when,
)

from platewise import settings
from platewise.functions.fields import (
    RESTAURANT_TERM,
    location_rollup_columns,
    category_labels,
    has_location,
    is_restaurant,
    parse_review_date,
)
from platewise.plans.joins import lookup
from platewise.plans.scratch import materialize
from platewise.plans.sizing import fits_broadcast, stored_bytes
from platewise.sources.schemas import LOCATION, REVIEW_COLUMNS

UNKNOWN = "unknown"
# Multiplier for the broadcast threshold when broadcasting avoids shuffling all review texts.
TEXT_BROADCAST_FACTOR = 4


def filter_restaurants(businesses: DataFrame, term: str = RESTAURANT_TERM) -> DataFrame:
    """Return the businesses whose categories contain `term`, keeping all columns."""
    return businesses.filter(is_restaurant(term=term))


def filter_restaurant_rows(df: DataFrame, businesses: DataFrame) -> DataFrame:
    """Keep the rows whose `business_id` belongs to a restaurant."""
    return lookup(
        df,
        filter_restaurants(businesses).select("business_id"),
        "business_id",
        "left_semi",
    )


def locations(businesses: DataFrame) -> DataFrame:
    """Return `business_id`, `city` and `state` for businesses with both a city and a state."""
    return businesses.filter(has_location()).select("business_id", *LOCATION)


def restaurant_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return restaurant reviews with the restaurant's city added as `bus_city`."""
    return _with_restaurant_location(reviews, businesses).drop("state")


def restaurant_reviews_by_state(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return restaurant reviews with non-empty `state` and `year` partition columns."""
    year = when(parse_review_date().isNotNull(), substring("date", 1, 4))
    state = when(col("state") != "", col("state"))
    return _with_restaurant_location(reviews, businesses).withColumns(
        {"state": state.otherwise(UNKNOWN), "year": year.otherwise(UNKNOWN)}
    )


def _with_restaurant_location(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    location_dim = filter_restaurants(businesses).selectExpr(
        "business_id", "city AS bus_city", "state"
    )
    joined = _prepare_location_lookup(reviews, location_dim)
    return joined.select(*sorted(REVIEW_COLUMNS), "bus_city", "state")


def _prepare_location_lookup(reviews: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Join reviews to locations, which often fit in a broadcast once materialized separately."""
    if not fits_broadcast(location_dim) and stored_bytes(reviews) > stored_bytes(
        location_dim
    ):
        location_dim = materialize(location_dim)
        if stored_bytes(
            location_dim
        ) <= TEXT_BROADCAST_FACTOR * settings.BROADCAST_BYTES.of(location_dim):
            return reviews.join(broadcast(location_dim), "business_id")
    return lookup(reviews, location_dim, "business_id")


def location_spellings(businesses: DataFrame) -> DataFrame:
    """Map location spellings that differ in case or surrounding spaces to the most common one."""
    normalized_location = expr(
        "struct(lower(trim(city)) AS city, lower(trim(state)) AS state)"
    )
    spellings = (
        locations(businesses)
        .groupBy(LOCATION)
        .agg(count("*").alias("business_count"))
        .withColumn("place", normalized_location)
    )
    canonical = expr("min(struct(-business_count, city, state)) AS main")
    inconsistent = (
        spellings.groupBy("place").agg(canonical, count("*").alias("n")).filter("n > 1")
    )
    return spellings.join(inconsistent, "place").selectExpr(
        *LOCATION,
        "business_count",
        "main.city AS main_city",
        "main.state AS main_state"
    )


def cuisine_facets(businesses: DataFrame) -> DataFrame:
    """Compute restaurant count and mean stars per category label by city, by state and overall."""
    restaurant_labels = (
        filter_restaurants(businesses)
        .filter(has_location())
        .select(*LOCATION, "stars", explode(category_labels()).alias("label"))
    )
    grouping_sets = [["label", "state", "city"], ["label", "state"], ["label"]]
    return (
        restaurant_labels.groupingSets(grouping_sets, "label", "state", "city")
        .agg(count("*").alias("restaurant_count"), avg("stars").alias("mean_stars"))
        .select(*location_rollup_columns(), "label", "restaurant_count", "mean_stars")
    )
