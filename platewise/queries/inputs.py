"""Shared helpers for loading and exporting query inputs."""

from pyspark.sql import Column, DataFrame, SparkSession

from platewise.operators import aspects, recommender, search, serving
from platewise.operators.lexicon import compile_lexicon, known_tokens
from platewise.plans.concurrency import run_concurrently
from platewise.plans.joins import lookup_stored
from platewise.plans.scratch import materialize, scratch_path
from platewise.plans.sizing import shared, repartition_if_small
from platewise.sources import files
from platewise.sources.tables import WordTables, read_table, read_tables

# Models are trained on reviews before this date and evaluated on the later ones.
HOLDOUT_START_DATE = "2023-01-01"


def read_reviews_and_businesses(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "reviews", "businesses")


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return compile_lexicon(WordTables.read(spark, data_dir))


def load_reviews_and_lexicon(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, "reviews"), load_lexicon(spark, data_dir)]


def load_profiles(
    spark: SparkSession, data_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Compute aspect profiles for all businesses, or only those matching `predicate`."""
    reviews, lexicon = load_reviews_and_lexicon(spark, data_dir)
    if predicate is not None:
        ids = (
            read_table(spark, data_dir, "businesses")
            .filter(predicate)
            .select("business_id")
        )
        reviews = lookup_stored(reviews, shared(ids), "business_id", "left_semi")
    return aspects.aspect_profile(reviews, lexicon)


def load_known_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir, "lex_senses", "lex_forms", "stop_words")
    return materialize(known_tokens(*tables))


def load_profiled_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_table(spark, data_dir, "reviews")
    return search.businesses_with_profile(reviews, load_known_tokens(spark, data_dir))


def load_recommendations(
    spark: SparkSession, data_dir: str, users: DataFrame | None = None
) -> DataFrame:
    return recommender.recommend_top_k(
        *read_reviews_and_businesses(spark, data_dir), users=users
    )


def load_requests_and_report(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the page requests and the report rows for the requesting users only."""
    requests, businesses = read_tables(spark, data_dir, "page_requests", "businesses")
    recommendations, profiles = run_concurrently(
        spark,
        lambda: materialize(load_recommendations(spark, data_dir, requests)),
        lambda: materialize(load_profiles(spark, data_dir)),
    )
    return [requests, serving.report_rows(recommendations, businesses, profiles)]


def export_json_lines(spark: SparkSession, data_dir: str, table: str) -> str:
    """Export a table as compressed JSON Lines for the batch jobs and return its path."""
    output_dir = scratch_path(spark, table)
    files.write_json(
        repartition_if_small(read_table(spark, data_dir, table)),
        output_dir,
        compressed=True,
    )
    return output_dir


def export_csv(df: DataFrame) -> str:
    """Export an intermediate result as CSV for the batch jobs and return its path."""
    output_dir = scratch_path(df.sparkSession, "csv")
    files.write_csv(df, output_dir)
    return output_dir
