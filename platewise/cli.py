"""Command-line interface. Run with `python -m platewise JOB ...` or through `spark-submit`."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from platewise import queries
from platewise.jobs import batch, chain
from platewise.session import build_session


def run_query(
    spark: SparkSession, name: str, data_folder: str, output_folder: str
) -> None:
    """Run a registered query on a folder of Parquet tables and write the result as Parquet."""
    registry = queries.get_query_registry()
    if name not in registry:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(registry))}"
        )
    registry[name](spark, data_folder).write.parquet(output_folder)


JOBS: dict[str, Callable] = {
    "clean-businesses": batch.clean_businesses,
    "clean-reviews": batch.clean_reviews,
    "recommend": batch.recommend,
    "score-aspects": batch.score_aspects,
    "search": batch.search_for_visitor,
    "report": batch.build_report,
    "serve": batch.serve_user,
    "chain": chain.run_chain,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job from its signature. Keyword-only parameters become options."""
    parser = argparse.ArgumentParser(prog="platewise")
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.kind is not parameter.KEYWORD_ONLY:
                arg_type = int if parameter.annotation is int else str
                subparser.add_argument(parameter.name, type=arg_type)
            elif parameter.annotation is bool:
                flag_action = argparse.BooleanOptionalAction
                subparser.add_argument(
                    option, action=flag_action, default=parameter.default
                )
            elif parameter.default is parameter.empty:
                subparser.add_argument(option, required=True)
            else:
                subparser.add_argument(option, default=parameter.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    JOBS[job_name](build_session(f"platewise {job_name}"), **options)
