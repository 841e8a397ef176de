"""Column expressions for parsing and validating listing and review fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from platewise.functions.text import split_and_trim

RESTAURANT_TERM = "Restaurant"
SCORE_DECIMALS = 9


def is_restaurant(
    categories_col: str = "categories", term: str = RESTAURANT_TERM
) -> Column:
    """Return whether the categories contain `term` (case-sensitive). Never null."""
    return col(categories_col).isNotNull() & col(categories_col).cast(
        "string"
    ).contains(term)


def category_labels(categories_col: str = "categories") -> Column:
    """Split a comma-separated category list into distinct labels."""
    return split_and_trim(categories_col, ",")


def is_in_city(city: str, state: str) -> Column:
    return (col("city") == city) & (col("state") == state)


def has_location() -> Column:
    return expr("city IS NOT NULL AND state IS NOT NULL")


def has_valid_stars() -> Column:
    """Return whether the star rating is between 1 and 5 inclusive. Never null."""
    return expr("stars IS NOT NULL AND stars >= 1 AND stars <= 5")


def parse_review_date(date_col: str = "date") -> Column:
    """Parse the review date. Return null unless it is a valid date in strict yyyy-MM-dd format."""
    is_well_formed = col(date_col).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return when(is_well_formed, col(date_col).try_cast("date"))


def round_score(score: Column | str) -> Column:
    """Round a score to remove floating-point noise that depends on summation order."""
    return F.round(score, SCORE_DECIMALS)


def location_rollup_columns() -> list[Column]:
    """Return `level`, `state` and `city` for a rollup over non-null locations; `*` means "any"."""
    level = expr(
        "CASE WHEN state IS NULL THEN 'all' WHEN city IS NULL THEN 'state' ELSE 'city' END"
    )
    location_cols = [coalesce(name, lit("*")).alias(name) for name in ("state", "city")]
    return [level.alias("level"), *location_cols]
