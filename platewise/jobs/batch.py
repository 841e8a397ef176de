"""Core batch jobs that read folders of JSON Lines or CSV and write to an output folder.

By default, the recommender and aspect jobs overwrite existing output, while the others fail if the
folder exists. See `files.output_to` for overwrite semantics. A malformed JSON line fails the
recommender; the other jobs write it to `_quarantine` under their output folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, variant_get

from platewise.functions.text import split_and_trim
from platewise.operators import aspects, catalog, recommender, search, serving
from platewise.operators.lexicon import compile_lexicon
from platewise.plans.concurrency import run_concurrently
from platewise.plans.ranking import check_limit
from platewise.plans.scratch import materialize
from platewise.sources import files, schemas
from platewise.sources.tables import WordTables


def clean_businesses(
    spark: SparkSession,
    business_folder: str,
    output_folder: str,
    *,
    single_file: bool = False,
    replace: bool = False,
) -> None:
    """Filter businesses to restaurants and write their original JSON lines unchanged."""
    with files.output_to(spark, output_folder, replace, [business_folder]) as target:
        lines = files.read_lines(spark, business_folder)
        listings = lines.withColumn(
            "categories", variant_get("record", "$.categories", "string")
        )
        restaurants = catalog.filter_restaurants(listings).select("value")
        (restaurants.repartition(1) if single_file else restaurants).write.text(target)
        files.quarantine(spark, target, businesses=business_folder)


def clean_reviews(
    spark: SparkSession,
    business_folder: str,
    review_folder: str,
    output_folder: str,
    *,
    single_file: bool = False,
    compressed: bool = False,
    replace: bool = False,
) -> None:
    """Write restaurant reviews as JSON Lines, enriched with each restaurant's city."""
    with files.output_to(
        spark, output_folder, replace, [business_folder, review_folder]
    ) as target:
        # Read stars as VARIANT so that both integer and fractional ratings pass through.
        reviews = files.read_json(
            spark, review_folder, schemas.review_schema(stars="VARIANT")
        )
        clean_df = catalog.restaurant_reviews(
            reviews, files.read_listings(spark, business_folder)
        )
        files.write_json(
            clean_df, target, single_file=single_file, compressed=compressed
        )
        files.quarantine(
            spark, target, businesses=business_folder, reviews=review_folder
        )


def recommend(
    spark: SparkSession,
    review_folder: str,
    business_folder: str,
    k: int,
    output_folder: str,
    *,
    replace: bool = True,
) -> None:
    """Write the top `k` unvisited businesses in each user's home location as CSV.

    Rows are sorted by user, then by descending predicted stars. Malformed input fails the job.
    """

    def read_materialized(folder: str, schema: str) -> DataFrame:
        return materialize(files.read_json_strictly(spark, folder, schema))

    check_limit(k)
    with files.output_to(
        spark, output_folder, replace, [review_folder, business_folder]
    ) as target:
        reviews, businesses = run_concurrently(
            spark,
            lambda: read_materialized(
                review_folder, "user_id STRING, business_id STRING, stars DOUBLE"
            ),
            lambda: read_materialized(
                business_folder, "business_id STRING, city STRING, state STRING"
            ),
        )
        recommendations = recommender.recommend_top_k(reviews, businesses, k)
        sort_cols = [
            "user_id",
            desc("predicted_stars"),
            desc("recommendation_business_id"),
        ]
        files.write_csv(recommendations, target, order=sort_cols)


def score_aspects(
    spark: SparkSession,
    review_folder: str,
    output_folder: str,
    *,
    word_folder: str,
    replace: bool = True,
) -> None:
    """Write each business's mean star rating and four aspect scores as CSV."""
    with files.output_to(spark, output_folder, replace, [review_folder]) as target:
        reviews = files.read_reviews(spark, review_folder)
        lexicon = compile_lexicon(WordTables.read(spark, word_folder))
        files.write_csv(aspects.aspect_profile(reviews, lexicon), target)
        files.quarantine(spark, target, reviews=review_folder)


def search_for_visitor(
    spark: SparkSession,
    business_folder: str,
    review_folder: str,
    profile_folder: str,
    city: str,
    state: str,
    keywords: str | Sequence[str],
    k: int,
    output_folder: str,
    *,
    replace: bool = False,
) -> None:
    """Write the top `k` search results by rating as a single CSV file with a header."""
    check_limit(k)
    inputs = [business_folder, review_folder, profile_folder]
    with files.output_to(spark, output_folder, replace, inputs) as target:
        businesses = files.read_listings(spark, business_folder)
        reviews = files.read_reviews(spark, review_folder)
        profiles = files.read_csv(spark, profile_folder, schemas.ASPECT_PROFILE)
        top_matches = search.visitor_top_k(
            businesses, reviews, profiles, city, state, keywords, k
        )
        sort_cols = [desc_nulls_last("stars"), "businessId"]
        files.write_csv(
            top_matches, target, header=True, order=sort_cols, single_file=True
        )
        files.quarantine(
            spark, target, businesses=business_folder, reviews=review_folder
        )


def build_report(
    spark: SparkSession,
    business_folder: str,
    recommendation_folder: str,
    profile_folder: str,
    output_folder: str,
    *,
    single_file: bool = False,
    replace: bool = False,
) -> None:
    """Write the web page's serving table as CSV with a header, sorted by row id."""
    inputs = [business_folder, recommendation_folder, profile_folder]
    with files.output_to(spark, output_folder, replace, inputs) as target:
        report = serving.recommendation_report(
            files.read_csv(spark, recommendation_folder, schemas.RECOMMENDATION),
            files.read_listings(spark, business_folder),
            files.read_csv(spark, profile_folder, schemas.ASPECT_PROFILE),
        )
        files.write_csv(
            report, target, header=True, order=["id"], single_file=single_file
        )
        files.quarantine(spark, target, businesses=business_folder)


def serve_user(
    spark: SparkSession,
    report_folder: str,
    user_id: str,
    output_folder: str,
    *,
    cuisines: str = "",
    replace: bool = False,
) -> None:
    """Write a user's recommendations from a completed report as a single CSV file with a header.

    If `cuisines` is set (comma-separated labels), only restaurants with a matching label are kept.
    """
    with files.output_to(spark, output_folder, replace, [report_folder]) as target:
        report = files.read_csv(spark, report_folder, schemas.REPORT, header=True)
        user_rows = report.filter(col("userId") == user_id)
        request = spark.range(1, numPartitions=1).select(
            col("id").alias("request_id"),
            lit(user_id).alias("user_id"),
            split_and_trim(lit(cuisines), ",").alias("cuisines"),
        )
        page = (serving.filter_by_cuisine if cuisines else serving.user_top_n)(
            request, user_rows
        )
        files.write_csv(page, target, header=True, order=["rank"], single_file=True)
