"""Tests for jobs that read and write directories."""

import csv
import gzip
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from platewise import cli, settings
from platewise.jobs import batch, publish
from platewise.jobs.chain import run_chain
from platewise.operators import catalog
from platewise.operators.aspects import aspect_profile
from platewise.sources import files, filesystem, schemas
from platewise.sources.tables import WordTables, read_table
from tests.awkward_data import NAMES
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_review,
    collect_sorted_rows,
    table,
)
from tests.test_data_movement import shuffled_columns
from tests.test_recommender import LISTINGS, RATINGS


def write_lines(directory: Path, records: list) -> str:
    directory.mkdir()
    lines = (
        record if isinstance(record, str) else json.dumps(record) for record in records
    )
    (directory / "part.json").write_text("\n".join(lines) + "\n")
    return str(directory)


def list_part_files(directory) -> list[Path]:
    return sorted(Path(directory).glob("part-*"))


def read_json_records(directory) -> list[dict]:
    return [
        json.loads(line)
        for part in list_part_files(directory)
        for line in part.read_text().splitlines()
    ]


def read_csv_rows(directory) -> list[list[str]]:
    return [
        row
        for part in list_part_files(directory)
        for row in csv.reader(part.open(newline=""))
    ]


@pytest.fixture
def businesses(tmp_path):
    extra_fields = {
        "name": 'A "B",\nC',
        "address": "",
        "postal_code": "007",
        "hours": {"Mon": [9, 17]},
    }
    return write_lines(
        tmp_path / "businesses", [listing | extra_fields for listing in LISTINGS]
    )


@pytest.fixture
def reviews(tmp_path):
    extra_fields = {
        "date": "2020-01-01",
        "text": "good pizza",
        "useful": 0,
        "funny": 0,
        "cool": 0,
    }
    records = [row | extra_fields for row in RATINGS]
    records[0]["stars"] = 5.0
    return write_lines(tmp_path / "reviews", records)


def test_csv_round_trip_preserves_special_characters_nulls_and_empty_strings(
    spark, tmp_path
):
    values = [
        *NAMES,
        "\r",
        '"',
        '""',
        '\\"',
        "\t",
        "a\n",
        "a\0b",
        "\0",
        "\ufeffa",
        "\u2028",
        "\\",
    ]
    rows = [(value, i) for i, value in enumerate(values)]
    output_dir = f"{tmp_path}/out"
    schema = "value STRING, number INT"
    files.write_csv(spark.createDataFrame(rows, schema), output_dir, order=["number"])
    assert (
        sorted(
            collect_sorted_rows(files.read_csv(spark, output_dir, schema)),
            key=lambda row: row[1],
        )
        == rows
    )
    assert read_csv_rows(output_dir) == [[value or "", str(i)] for value, i in rows]


def test_cleaning_preserves_undeclared_fields_and_is_idempotent(
    spark, businesses, tmp_path
):
    batch.clean_businesses(spark, businesses, f"{tmp_path}/once", single_file=True)
    batch.clean_businesses(spark, f"{tmp_path}/once", f"{tmp_path}/twice")
    originals = list(
        map(json.loads, Path(businesses, "part.json").read_text().splitlines())
    )
    assert len(list_part_files(tmp_path / "once")) == 1
    assert (
        read_json_records(tmp_path / "once")
        == read_json_records(tmp_path / "twice")
        == originals[:3]
    )


def test_cleaning_preserves_raw_lines_and_quarantines_malformed_lines(spark, tmp_path):
    valid_lines = [
        f'{{"categories":"Restaurants",  "seats": {seats}}}'
        for seats in (12, '"few"', "true")
    ]
    # This line is intentionally malformed.
    truncated_line = '{"categories": "Restaurants", "na'
    batch.clean_businesses(
        spark,
        write_lines(tmp_path / "in", [*valid_lines, truncated_line]),
        f"{tmp_path}/out",
    )
    assert collect_sorted_rows(spark.read.text(f"{tmp_path}/out")) == [
        (line,) for line in sorted(valid_lines)
    ]
    quarantine_files = list_part_files(tmp_path / "out/_quarantine/businesses")
    assert [part.read_text() for part in quarantine_files] == [truncated_line + "\n"]


def test_missing_stop_words_default_to_english(spark, tmp_path):
    assert ("the",) in collect_sorted_rows(
        read_table(spark, str(tmp_path), "stop_words")
    )


def test_cleaning_reviews_preserves_fractional_and_null_stars(
    spark, businesses, tmp_path
):
    input_dir = write_lines(
        tmp_path / "odd", [make_review("u", "A", stars) for stars in (4, 4.5, None)]
    )
    batch.clean_reviews(
        spark, businesses, input_dir, f"{tmp_path}/out", single_file=True
    )
    actual = {
        (record["stars"], record["bus_city"])
        for record in read_json_records(tmp_path / "out")
    }
    assert actual == {(4, "Alton"), (4.5, "Alton"), (None, "Alton")}


def test_jobs_fail_if_output_exists(spark, businesses, reviews, tmp_path):
    existing_dir = write_lines(tmp_path / "taken", [])
    for job, args in [
        (batch.clean_businesses, [businesses]),
        (batch.clean_reviews, [businesses, reviews]),
        (
            batch.search_for_visitor,
            [businesses, reviews, "profiles", "Alton", "AA", "pizza", 2],
        ),
        (batch.build_report, [businesses, "recommendations", "profiles"]),
    ]:
        with pytest.raises(FileExistsError):
            job(spark, *args, existing_dir)


def test_job_rejects_output_path_overlapping_input(
    spark, businesses, reviews, tmp_path
):
    with pytest.raises(ValueError, match="overlaps"):
        batch.recommend(spark, reviews, businesses, 2, str(tmp_path))


def test_next_job_completes_interrupted_output_swap(spark, tmp_path, monkeypatch):
    output_dir = tmp_path / "out"
    original_rename = filesystem.rename

    def write_output(content: str, interrupt: bool = False) -> None:
        with files.output_to(spark, str(output_dir), replace=True) as target:
            spark.range(1, numPartitions=1).selectExpr(f"'{content}'").write.text(
                target
            )
            if interrupt:
                raise InterruptedError

    def rename_and_interrupt(*args) -> None:
        original_rename(*args)
        raise InterruptedError

    write_output("first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "rename", rename_and_interrupt)
        write_output("second")
    assert not output_dir.exists()
    with pytest.raises(InterruptedError):
        write_output("third", interrupt=True)
    assert [part.read_text() for part in output_dir.glob("part-*")] == ["second\n"]


def test_sorted_recommendations_replace_existing_output(
    spark, businesses, reviews, tmp_path
):
    output_dir = write_lines(tmp_path / "out", ["earlier"])
    cli.main(["recommend", reviews, businesses, "3", output_dir])
    assert [
        "".join(row[:2]) for row in read_csv_rows(output_dir)
    ] == "u1D u1C u2B u3A u5D u5C u5B".split()
    assert not Path(output_dir, "part.json").exists()
    assert [backup.read_text() for backup in tmp_path.glob("_replaced-*-out/*")] == [
        "earlier\n"
    ]


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    "line", ['{"user_id": null, "te', "", "[]", "{} x", '{"stars": "five"}']
)
def test_recommender_fails_on_malformed_line_and_preserves_existing_output(
    spark, businesses, tmp_path, line
):
    malformed_dir = write_lines(tmp_path / "broken", [*RATINGS, line])
    output_dir = write_lines(tmp_path / "out", ["earlier"])
    with pytest.raises(PySparkException):
        batch.recommend(spark, malformed_dir, businesses, 2, output_dir)
    assert Path(output_dir, "part.json").exists()


def test_pipeline_reruns_only_incomplete_stages(
    spark, businesses, reviews, empty_dir, tmp_path
):
    root = tmp_path / "chain"
    report_dir = run_chain(
        spark, businesses, reviews, 2, str(root), word_folder=empty_dir
    )
    expected = collect_sorted_rows(
        files.read_csv(spark, report_dir, schemas.REPORT, header=True)
    )
    assert [row[0] for row in expected] == [1, 2, 3, 4, 5]
    files_by_stage = {stage.name: list_part_files(stage) for stage in root.iterdir()}

    for stage in ("profiles", "report"):
        (root / stage / "_SUCCESS").unlink()
        (root / stage / "part-half-written.csv").write_text("A,1")
    run_chain(spark, businesses, reviews, 2, str(root), word_folder=empty_dir)
    assert (
        collect_sorted_rows(
            files.read_csv(spark, report_dir, schemas.REPORT, header=True)
        )
        == expected
    )
    rerun_stages = {
        name
        for name in files_by_stage
        if list_part_files(root / name) != files_by_stage[name]
    }
    assert rerun_stages == {"profiles", "report"}

    with pytest.raises(ValueError, match="belongs to a run"):
        run_chain(spark, businesses, reviews, 3, str(root), word_folder=empty_dir)

    cli.main(["serve", report_dir, "u5", f"{tmp_path}/page"])
    cli.main(
        ["serve", report_dir, "u5", f"{tmp_path}/chinese", "--cuisines", "Thai,Chinese"]
    )
    assert [row[1:3] for row in read_csv_rows(tmp_path / "page")[1:]] == [
        ["1", "B"],
        ["2", "C"],
    ]
    assert [row[2:4] for row in read_csv_rows(tmp_path / "chinese")[1:]] == [["1", "B"]]

    profiles_dir = f"{root}/profiles"
    results_dir = f"{tmp_path}/found"
    cli.main(
        [
            "search",
            businesses,
            reviews,
            profiles_dir,
            "Alton",
            "AA",
            "pizza",
            "2",
            results_dir,
        ]
    )
    assert [row[1:3] for row in read_csv_rows(results_dir)] == [
        ["businessId", "businessName"],
        ["C", 'A "B",\nC'],
        ["B", 'A "B",\nC'],
    ]


def test_pipeline_validates_inputs_before_writing(
    spark, businesses, empty_dir, tmp_path
):
    root = tmp_path / "chain"
    with pytest.raises(FileNotFoundError):
        run_chain(
            spark, businesses, f"{tmp_path}/absent", 2, str(root), word_folder=empty_dir
        )
    missing_fields_dir = write_lines(tmp_path / "bare", RATINGS)
    with pytest.raises(ValueError, match="cool, date, funny, useful"):
        run_chain(
            spark, businesses, missing_fields_dir, 2, str(root), word_folder=empty_dir
        )
    assert not root.exists()


def test_rerunning_a_state_overwrites_only_its_partitions(spark, tmp_path):
    states = {"A": "Q/Ä ", "B": "007", "C": "new"}
    listings = [
        {"business_id": business_id, "state": state, "categories": "Restaurant"}
        for business_id, state in states.items()
    ]

    def write_reviews(business_ids: str, date: str, state=None):
        reviews_df = table(
            spark,
            "reviews",
            [
                make_review("u", business_id, 3, date=date)
                for business_id in business_ids
            ],
        )
        publish.write_reviews_by_state(
            reviews_df, table(spark, "businesses", listings), output_dir, state
        )

    output_dir = f"{tmp_path}/by-state"
    write_reviews("AB", "2020-01-01")
    write_reviews("ABC", "2021-01-01", state="Q/Ä ")
    write_reviews("ABC", "", state="new")
    assert collect_sorted_rows(
        publish.read_reviews_by_state(spark, output_dir), "state", "year"
    ) == [
        ("007", "2020"),
        ("Q/Ä ", "2021"),
        ("new", "unknown"),
    ]


def test_keyword_lookup_reads_only_matching_partition(spark, awkward_dir, tmp_path):
    index_dir = tmp_path / "index"
    publish.write_keyword_index(
        read_table(spark, awkward_dir, "reviews"), str(index_dir)
    )
    entries = spark.read.parquet(str(index_dir)).filter("word = 'sushi!'")
    expected = collect_sorted_rows(entries.drop("bucket"))
    bucket = entries.first().bucket
    # Corrupt the other buckets so that any attempt to read them fails.
    for part in index_dir.glob("*/part-*"):
        if part.parent.name != f"bucket={bucket}":
            part.write_text("unreadable")
    assert (
        collect_sorted_rows(publish.read_keyword_index(spark, str(index_dir), "sushi!"))
        == expected
    )


def test_published_lookup_tables_load_as_lexicon(spark, awkward_dir, tmp_path):
    reviews_df = read_table(spark, awkward_dir, "reviews")
    words = WordTables.read(spark, awkward_dir)
    lemmas_dir = f"{tmp_path}/lemmas"
    roles_dir = f"{tmp_path}/roles"
    publish.write_token_lemmas(
        reviews_df, words.stop_words, words.senses, words.forms, lemmas_dir
    )
    publish.write_lemma_roles(
        words.senses, words.synsets, words.hypernyms, words.tags, roles_dir
    )
    profiles = aspect_profile(
        reviews_df, publish.read_lexicon(spark, lemmas_dir, roles_dir)
    )
    assert_same_rows(profiles, run_reference_sql(awkward_dir, "aspect_profile"))


def test_pipeline_gzips_intermediate_reviews(
    spark, businesses, reviews, empty_dir, tmp_path
):
    run_chain(spark, businesses, reviews, 2, f"{tmp_path}/chain", word_folder=empty_dir)
    batch.clean_reviews(spark, businesses, reviews, f"{tmp_path}/plain")
    gzip_files = list_part_files(tmp_path / "chain/restaurant_reviews")
    lines = [
        line
        for part in gzip_files
        for line in gzip.decompress(part.read_bytes()).splitlines()
    ]
    assert lines and list(map(json.loads, lines)) == read_json_records(
        tmp_path / "plain"
    )


def test_join_with_wide_listings_does_not_shuffle_review_text(spark, tmp_path):
    session = spark.newSession()
    for key in (settings.BROADCAST_BYTES.key, "spark.sql.autoBroadcastJoinThreshold"):
        session.conf.set(key, 2_000)
    listings_dir = write_lines(
        tmp_path / "wide", [row | {"address": "x" * 5_000} for row in LISTINGS]
    )
    reviews_dir = write_lines(
        tmp_path / "long",
        [make_review("u", business_id, 4, "x" * 20_000) for business_id in "AAD"],
    )
    listings = files.read_listings(session, listings_dir)
    actual = catalog.restaurant_reviews(
        files.read_reviews(session, reviews_dir), listings
    )
    assert "text" not in shuffled_columns(actual)
    assert (
        collect_sorted_rows(actual, "business_id", "bus_city") == [("A", "Alton")] * 2
    )
