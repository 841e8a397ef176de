"""Streaming jobs produce correct results despite crashes, batch replays and late-arriving data."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from platewise.operators.recommender import Recommender
from platewise.queries import inputs
from platewise.sources.tables import read_tables
from platewise.streaming import feed, reviews, traffic
from platewise.streaming.running import read_stream
from tests.support import START, make_review, collect_sorted_rows, table

STATIC_INPUTS = {
    "businesses": lambda spark, data_dir: read_tables(spark, data_dir, "businesses"),
    "lexicon": lambda spark, data_dir: [inputs.load_lexicon(spark, data_dir)],
    "search": lambda spark, data_dir: [
        *read_tables(spark, data_dir, "businesses", "reviews"),
        inputs.load_profiled_businesses(spark, data_dir),
    ],
    "lists": lambda spark, data_dir: [
        Recommender(*inputs.read_reviews_and_businesses(spark, data_dir)).candidates(8)
    ],
    None: lambda spark, data_dir: [],
}
JOBS = {
    "stream_restaurant_reviews": (
        feed.RestaurantReviewStream,
        ["review_feed"],
        "businesses",
    ),
    "stream_live_ratings": (feed.LiveRatingStream, ["review_feed"], None),
    "stream_aspect_profile": (reviews.AspectProfileStream, ["reviews"], "lexicon"),
    "stream_home_location": (reviews.HomeLocationStream, ["reviews"], "businesses"),
    "stream_item_cooccurrence": (reviews.CooccurrenceStream, ["reviews"], None),
    "stream_rating_bursts": (reviews.RatingBurstStream, ["reviews"], None),
    "stream_visitor_search": (
        traffic.VisitorSearchStream,
        ["visitor_searches"],
        "search",
    ),
    "stream_keyword_demand": (traffic.KeywordDemandStream, ["visitor_searches"], None),
    "stream_page_sessions": (traffic.PageSessionStream, ["page_requests"], None),
    "stream_recommendation_uptake": (
        traffic.RecommendationUptakeStream,
        ["page_requests", "review_feed"],
        "lists",
    ),
}


def simulate_crash_before_commit(job_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between batch write and commit."""
    for commit_log in job_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commit_log.iterdir() if entry.name.isdigit()
        )
        (commit_log / str(last_batch_id)).unlink()
        (commit_log / f".{last_batch_id}.crc").unlink(missing_ok=True)


def process_batch(job, source: str, rows: list):
    landing_dir = f"{job.folder}-landing"
    table(job.spark, source, rows).write.parquet(landing_dir, mode="append")
    job.start(read_stream(job.spark, landing_dir, source))
    job.wait()
    return job.result()


def test_late_page_view_merges_two_sessions(spark, tmp_path):
    job = traffic.PageSessionStream(spark, f"{tmp_path}/job")

    def process_page_views(*minutes: int) -> list:
        views = [
            (minute, START + timedelta(minutes=minute), "u", None) for minute in minutes
        ]
        return collect_sorted_rows(
            process_batch(job, "page_requests", views), "request_count"
        )

    assert process_page_views(0, 60, 91) == [(1,), (1,), (1,)]
    assert process_page_views(30) == [(1,), (3,)]


def test_review_update_moves_rating_and_timestamp_to_new_business(spark, tmp_path):
    job = feed.LiveRatingStream(spark, f"{tmp_path}/job")

    def process_review_feed(*records: tuple) -> list:
        feed_rows = [
            (
                minute,
                "lines.json",
                START + timedelta(minutes=minute),
                json.dumps(record),
            )
            for minute, review_id, business_id, stars in records
            for record in [make_review("u", business_id, stars, review_id=review_id)]
        ]
        return [
            (*row[:3], row[3].minute)
            for row in collect_sorted_rows(process_batch(job, "review_feed", feed_rows))
        ]

    assert process_review_feed((1, "x", "A", 2), (3, "y", "A", 4)) == [("A", 2, 3.0, 3)]
    assert process_review_feed((5, "y", "B", 5), (0, "x", "C", 1)) == [
        ("A", 1, 2.0, 1),
        ("B", 1, 5.0, 5),
    ]
    assert process_review_feed((4, "x", "B", 1)) == [("B", 2, 3.0, 5)]


def test_late_reviews_retract_rating_burst(spark, tmp_path):
    job = reviews.RatingBurstStream(spark, f"{tmp_path}/job")

    def process_reviews(review_date: str, *ratings: int) -> list:
        rows = [make_review("u", "A", stars, date=review_date) for stars in ratings]
        return collect_sorted_rows(
            process_batch(job, "reviews", rows), "week_start", "review_count"
        )

    assert process_reviews("2024-01-07", 1, 1, 1, 1, 3) == [(START.date(), 5)]
    assert process_reviews("2024-01-01", 4) == []


def test_review_stream_accepts_json_lines_with_decimal_stars(spark, lexicon, tmp_path):
    (tmp_path / "landing").mkdir()
    for name, stars in {"first": 5.0, "second": 3}.items():
        line = json.dumps(make_review("u", "A", stars, "good pizza"))
        (tmp_path / "landing" / f"{name}.json").write_text(line)
    job = reviews.AspectProfileStream(spark, f"{tmp_path}/job")
    job.start(read_stream(spark, f"{tmp_path}/landing", "reviews", 1, "json"), lexicon)
    job.wait()
    assert collect_sorted_rows(job.result(), "review_count", "ave_stars", "food") == [
        (2, 4.0, 2.0)
    ]
