"""Tests for parsing raw feed lines. All lines, including the corrupt ones, are synthetic."""

import json

import pytest

from platewise.jobs import intake
from platewise.operators import feeds
from platewise.sources import files
from platewise.sources.tables import read_table, read_tables
from tests.awkward_data import MALFORMED_LINES
from tests.support import make_feed, collect_sorted_rows

IDS = '"review_id": "r", "user_id": "u", "business_id": "b"'


def parsed_column(parsed, column: str) -> list:
    return [value for _, value in collect_sorted_rows(parsed, "line_id", column)]


def test_line_must_be_a_single_complete_json_object(spark):
    valid = f'{{{IDS}, "stars": 5}}'
    malformed = [
        *MALFORMED_LINES[:-1],
        valid + "x",
        valid + "]",
        f"[{valid}]",
        valid.replace("5", "NaN"),
    ]
    statuses = parsed_column(
        feeds.parse_reviews(make_feed(spark, [f" {valid}\t", *malformed])), "status"
    )
    assert statuses == ["ok"] + ["malformed"] * len(malformed)


def test_stars_must_be_an_integral_json_number_from_one_to_five(spark):
    cases = {
        "5": 5,
        "5.0": 5,
        "0.4e1": 4,
        "4.5": None,
        '"4"': None,
        "true": None,
        "0": None,
    }
    cases |= {"4.99999999999999999": None, "5.00000000000000000000": 5}
    lines = [f'{{{IDS}, "stars": {stars}}}' for stars in cases]
    assert parsed_column(feeds.parse_reviews(make_feed(spark, lines)), "stars") == list(
        cases.values()
    )


def test_invalid_vote_counts_become_null(spark):
    cases = {"-1": -1, "2.0": 2, "2147483647": 2**31 - 1}
    cases |= dict.fromkeys(["2147483648", "1e999", '"2"'])
    lines = [f'{{{IDS}, "stars": 1, "cool": {votes}}}' for votes in cases]
    parsed = feeds.parse_reviews(make_feed(spark, lines))
    assert parsed_column(parsed, "cool") == list(cases.values())
    assert set(parsed_column(parsed, "status")) == {"ok"}


def test_parses_legacy_business_schema(spark):
    records = [
        {"address": 12, "categories": ["Thai", "", "Bars"], "postal code": "007"},
        {
            "address": 10**25,
            "categories": [],
            "postal_code": 7,
            "postal code": "x",
            "stars": 4,
        },
        {
            "address": 12.0,
            "categories": ["Thai", None],
            "postal_code": "",
            "stars": "4",
        },
    ]
    lines = [json.dumps({"business_id": "b"} | record) for record in records]
    parsed = feeds.parse_businesses(make_feed(spark, lines))
    assert collect_sorted_rows(
        parsed, "line_id", "address", "categories", "postal_code", "stars"
    ) == [
        (0, "12", "Thai, , Bars", "007", None),
        (1, str(10**25), "", "x", 4.0),
        (2, None, None, "", None),
    ]


def test_every_line_is_ingested_or_quarantined(spark, awkward_dir, tmp_path):
    lines = read_table(spark, awkward_dir, "review_feed")
    intake.split_feed(feeds.parse_reviews(lines), f"{tmp_path}/ok", f"{tmp_path}/bad")
    valid, quarantined = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("ok", "bad")
    )
    assert sorted(
        collect_sorted_rows(valid, "line_id")
        + collect_sorted_rows(quarantined, "line_id")
    ) == collect_sorted_rows(lines, "line_id")
    assert set(collect_sorted_rows(quarantined, *lines.columns)) < set(
        collect_sorted_rows(lines)
    )


def test_strict_reader_parses_accepted_files(spark, awkward_dir, tmp_path):
    lines = read_table(spark, awkward_dir, "review_feed")
    ingest_results = intake.ingest_review_files(
        lines, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    line_counts = dict(
        collect_sorted_rows(ingest_results.groupBy("accepted").sum("line_count"))
    )
    accepted = files.read_json_strictly(
        spark, f"{tmp_path}/in", "user_id STRING, stars DOUBLE"
    )
    assert len(accepted.dropna().collect()) == line_counts[True]
    assert spark.read.parquet(f"{tmp_path}/out").count() == line_counts[False]


def test_validation_rejects_schema_mismatch_before_writing(
    spark, awkward_dir, tmp_path
):
    reviews, businesses = read_tables(spark, awkward_dir, "reviews", "businesses")
    invalid_reviews = reviews.withColumn("stars", reviews.stars.cast("string")).drop(
        "cool"
    )
    with pytest.raises(
        ValueError, match="stars should be int but is string; cool .* missing"
    ):
        intake.validate_dumps(invalid_reviews, businesses, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_nested_number_overflowing_double_is_profiled_as_number(spark):
    types = feeds.profile_field_types(make_feed(spark, ['{"a": {"b": 1e999}}']))
    assert collect_sorted_rows(types, "path", "json_type") == [
        ("a", "object"),
        ("a.b", "number"),
    ]
