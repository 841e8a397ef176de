"""Data quality checks for the review and business datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    expr,
    lit,
    when,
)
from pyspark.sql.types import StructType

from platewise.functions.fields import has_valid_stars, parse_review_date
from platewise.operators.tokens import deduplicate_reviews
from platewise.plans.joins import lookup
from platewise.sources.schemas import REVIEW_COLUMNS

REVIEW_RULES = (
    "null_user",
    "unknown_business",
    "bad_stars",
    "bad_date",
    "null_text",
    "bad_votes",
    "repeated_row",
)
BUSINESS_RULES = ("no_location", "no_categories", "no_reviews")


def require_schema(df: DataFrame, expected_ddl: str, table_name: str) -> None:
    """Raise if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(expected_ddl)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError(f"{table_name}: {'; '.join(errors)}")


def check_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return deduplicated reviews with their original row count (`copies`) and `broken_rules`."""
    known_businesses = businesses.select("business_id", lit(True).alias("listed"))
    flagged = lookup(reviews, known_businesses, "business_id", "left")
    value_columns = [name for name in REVIEW_COLUMNS if name != "review_id"]
    violations = _true_condition_names(
        null_user=col("user_id").isNull(),
        unknown_business=col("listed").isNull(),
        bad_stars=~has_valid_stars(),
        bad_date=parse_review_date().isNull(),
        null_text=col("text").isNull(),
        bad_votes=expr("(useful >= 0 AND funny >= 0 AND cool >= 0) IS NOT TRUE"),
        repeated_row=col("copies") > 1,
    )
    deduplicated = deduplicate_reviews(flagged, *value_columns, "listed")
    return deduplicated.withColumn("broken_rules", violations).drop("listed")


def check_businesses(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each business with its `broken_rules` and with `copies` set to 1."""
    reviewed = (
        reviews.select("business_id").distinct().withColumn("reviewed", lit(True))
    )
    violations = _true_condition_names(
        no_location=expr("(city != '' AND state != '') IS NOT TRUE"),
        no_categories=expr("(categories != '') IS NOT TRUE"),
        no_reviews=col("reviewed").isNull(),
    )
    flagged = businesses.join(reviewed, "business_id", "left")
    return flagged.withColumns({"copies": lit(1), "broken_rules": violations}).drop(
        "reviewed"
    )


def rule_summary(
    source_df: DataFrame, failed_df: DataFrame, rules: Sequence[str]
) -> DataFrame:
    """Count `failed_rows` per `rule` in `failed_df`, alongside the `total_rows` of `source_df`."""

    def count_failures(rule: str) -> Column:
        # The first occurrence of a review does not count as a duplicate.
        row_count = col("copies") - 1 if rule == "repeated_row" else col("copies")
        return F.sum(when(array_contains("broken_rules", rule), row_count)).alias(rule)

    combined = source_df.select(lit(1).alias("row")).unionByName(
        failed_df.select("copies", "broken_rules"), allowMissingColumns=True
    )
    totals = combined.agg(
        count("row").alias("total_rows"), *map(count_failures, rules)
    ).fillna(0)
    return totals.unpivot("total_rows", list(rules), "rule", "failed_rows")


def _true_condition_names(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
