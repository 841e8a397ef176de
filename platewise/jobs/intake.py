"""Ingestion jobs that pass valid rows downstream and quarantine invalid rows with a reason."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_replace

from platewise.operators import feeds, validation
from platewise.plans.concurrency import run_concurrently
from platewise.plans.joins import lookup
from platewise.plans.scratch import materialize, store
from platewise.sources import schemas


def split_feed(
    parsed_df: DataFrame, table_folder: str, quarantine_folder: str
) -> DataFrame:
    """Write a parsed feed's valid records to a typed table and quarantine the rest.

    Returns every written record with its `status` and typed columns.
    """
    parsed_df = materialize(parsed_df)
    accepted_df, rejected_df = run_concurrently(
        parsed_df.sparkSession,
        lambda: store(feeds.accepted_records(parsed_df), table_folder),
        lambda: store(feeds.rejected_lines(parsed_df), quarantine_folder),
    )
    valid_df = accepted_df.drop("received_at").withColumn("status", lit(feeds.OK))
    return rejected_df.select("line_id", "status").unionByName(
        valid_df, allowMissingColumns=True
    )


def ingest_review_files(
    feed: DataFrame, accepted_folder: str, quarantine_folder: str
) -> DataFrame:
    """Write valid files as JSON Lines for the recommender, and quarantine invalid files in full.

    Returns the validation result for each file.
    """
    results = materialize(feeds.validate_review_files(feed))
    lines = lookup(
        feed, results.select("file_name", "accepted", "first_bad_line_id"), "file_name"
    )
    # Valid JSON has line breaks only between tokens, so replacing them with spaces is safe.
    single_line_json = regexp_replace("raw_line", r"[\r\n]", " ")
    lines.filter("accepted").select(single_line_json).write.text(accepted_folder)
    lines.filter("NOT accepted").drop("accepted").write.parquet(quarantine_folder)
    return results


def validate_dumps(
    reviews: DataFrame, businesses: DataFrame, output_folder: str
) -> DataFrame:
    """Validate the dumps' schemas, write rows that fail a rule, and count failures per rule."""
    validation.require_schema(reviews, schemas.TABLES["reviews"], "reviews")
    validation.require_schema(businesses, schemas.TABLES["businesses"], "businesses")

    def report_failures(
        name: str, df: DataFrame, checked_df: DataFrame, rules: tuple
    ) -> DataFrame:
        invalid_df = store(
            checked_df.filter("size(broken_rules) > 0"), f"{output_folder}/{name}"
        )
        counts = validation.rule_summary(df, invalid_df, rules)
        return counts.select(
            lit(name).alias("table_name"), "rule", "failed_rows", "total_rows"
        )

    checked_reviews = validation.check_reviews(reviews, businesses)
    checked_businesses = validation.check_businesses(businesses, reviews)
    return report_failures(
        "reviews", reviews, checked_reviews, validation.REVIEW_RULES
    ).unionByName(
        report_failures(
            "businesses", businesses, checked_businesses, validation.BUSINESS_RULES
        )
    )
