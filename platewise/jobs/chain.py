"""Resumable end-to-end pipeline from the raw dumps to the serving report."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, explode, json_object_keys, lit

from platewise.jobs import batch
from platewise.plans.concurrency import run_concurrently
from platewise.plans.ranking import check_limit
from platewise.sources import files, filesystem, schemas

# Number of lines sampled to discover input fields. A field missing from them triggers a full scan.
_SAMPLE_LINES = 100


def run_chain(
    spark: SparkSession,
    business_folder: str,
    review_folder: str,
    k: int,
    output_root: str,
    *,
    word_folder: str,
) -> str:
    """Run the cleaning, recommendation, aspect and report stages, and return the report folder.

    Each stage writes to a folder under `output_root`. Completed stages are skipped and incomplete
    ones are rerun, so an interrupted run can be resumed by restarting it with the same arguments.
    Restaurant reviews duplicate most of the dump, so they are stored as gzipped JSON Lines.
    """
    check_limit(k)
    for input_folder in (business_folder, review_folder):
        if filesystem.paths_overlap(spark, output_root, input_folder):
            raise ValueError(
                f"output root {output_root} overlaps the input {input_folder}"
            )
    require_fields(spark, business_folder, schemas.LISTING_COLUMNS)
    require_fields(spark, review_folder, schemas.REVIEW_COLUMNS)
    _register_run(
        spark,
        f"{output_root}/arguments",
        [business_folder, review_folder, word_folder, k],
    )

    restaurants, reviews, recommendations, profiles, report = (
        f"{output_root}/{name}"
        for name in (
            "restaurants",
            "restaurant_reviews",
            "recommendations",
            "profiles",
            "report",
        )
    )

    def make_stage(job: Callable, *args, output: str, **kwargs) -> Callable[[], None]:
        if filesystem.is_complete(spark, output):
            return lambda: None
        return partial(job, spark, *args, output, replace=True, **kwargs)

    make_stage(batch.clean_businesses, business_folder, output=restaurants)()
    make_stage(
        batch.clean_reviews, restaurants, review_folder, output=reviews, compressed=True
    )()
    run_concurrently(
        spark,
        make_stage(batch.recommend, reviews, restaurants, k, output=recommendations),
        make_stage(
            batch.score_aspects, reviews, output=profiles, word_folder=word_folder
        ),
    )
    make_stage(
        batch.build_report, restaurants, recommendations, profiles, output=report
    )()
    return report


def require_fields(spark: SparkSession, folder: str, fields: Sequence[str]) -> None:
    """Raise if `folder` does not exist, or if it has data but a required field never appears."""
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"input folder does not exist: {folder}")
    keys = spark.read.text(folder).select(json_object_keys("value").alias("keys"))
    sample = keys.take(_SAMPLE_LINES)
    missing = set(fields).difference(*(row["keys"] or [] for row in sample))
    if sample and missing:
        names = keys.select(explode("keys").alias("name")).filter(
            col("name").isin(missing)
        )
        missing -= {row.name for row in names.distinct().take(len(missing))}
        if missing:
            raise ValueError(f"{folder} lacks the fields {', '.join(sorted(missing))}")


def _register_run(spark: SparkSession, folder: str, run_args: list) -> None:
    """Save the run's arguments, or raise if the output belongs to a run with different ones."""
    current_args = repr(run_args)
    if not filesystem.is_complete(spark, folder):
        with files.output_to(spark, folder, replace=True) as target:
            spark.range(1, numPartitions=1).select(lit(current_args)).write.text(target)
    elif (saved_args := spark.read.text(folder).first().value) != current_args:
        raise ValueError(
            f"the output root belongs to a run with the arguments {saved_args}"
        )
