"""Query tests on a small synthetic dataset with hand-computed expected values."""

import math

import pytest
from pytest import approx

from platewise.operators.association import association_rules
from platewise.queries import recommending, searching, serving, text
from tests import awkward_data, tiny_lexicon
from tests.support import START, make_review, collect_sorted_rows, table

BUSINESSES = [
    dict(zip(["business_id", "name", "city", "state", "stars", "categories"], row))
    for row in [
        ("A", "Al's", "Alton", "AA", 4.0, "Restaurants, Latin American"),
        ("B", "Bo's", "Alton", "AA", 4.5, "American , Restaurants"),
        ("C", "Cy's", "Alton", "AA", None, "Restaurants"),
        ("D", "Di's", "Alton", "AA", 3.0, "Shopping"),
        ("E", "Ed's", "Alton", "AA", 5.0, "Restaurants"),
    ]
]
# Co-occurrence row totals: A 2 + 3 + 1 = 6, B 2, C 3, D 3.
# Mean stars of reviews covered by the lexicon: A 11/3, B 3, C 2.
REVIEWS = [
    make_review("u1", "A", 5, "Good pizza, the PIZZA", date="2022-01-01"),
    make_review("u1", "B", 3, "sushi great", date="2022-01-01"),
    make_review("u2", "A", 4, "cheap patio", date="2022-01-01"),
    make_review("u2", "C", 2, "bad pizza zzzz", date="2022-01-01"),
    make_review("u2", "D", 2, "qqqq", date="2022-01-01"),
    make_review("u3", "A", 2, "table", date="2022-01-01"),
]
SEARCHES = [
    (search_id, START, city, "AA", keywords, k)
    for search_id, (city, keywords, k) in enumerate(
        [
            ("Alton", "pizza--sushi", 2),
            ("Alton", "pizza", 0),
            ("alton", "pizza", 8),
            ("Alton", "Pizza", 8),
            ("Alton", "qqqq", 8),
            ("Alton", "dishes", 2),
        ]
    )
]
REQUESTS = [
    (1, START, "u3", None),
    (2, START, "u3", ["American", None]),
    (2, START, "u3", ["American", None]),
    (3, START, "u2", ["american"]),
    (4, START, "guest", []),
]
NEW_REVIEW = '{"review_id": "n", "user_id": "u1", "business_id": "D", "stars": 4}'


def write_test_dataset(tmp_path_factory, reviews: list[dict]) -> str:
    tables = {
        "businesses": BUSINESSES,
        "reviews": reviews,
        "visitor_searches": SEARCHES + SEARCHES[:1],
        "page_requests": REQUESTS,
        "review_feed": [(1, "lines.json", START, NEW_REVIEW)],
    }
    return awkward_data.write(
        str(tmp_path_factory.mktemp("worked")), tables | tiny_lexicon.TABLES
    )


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    return spark, write_test_dataset(tmp_path_factory, REVIEWS)


def test_user_top_n_ranks_profiled_businesses_by_mean_stars_for_requesting_users(site):
    assert collect_sorted_rows(serving.user_top_n(*site)) == [
        ("u2", 1, "B", "Bo's", None, 3.0),
        ("u3", 1, "B", "Bo's", None, 3.0),
        ("u3", 2, "C", "Cy's", None, 2.0),
    ]


def test_cuisine_filter_requires_exact_match_on_trimmed_category(site):
    rows = collect_sorted_rows(
        serving.filter_by_cuisine(*site), "request_id", "rank", "business_id"
    )
    assert rows == [(1, 1, "B"), (1, 2, "C"), (2, 1, "B")]


def test_aspect_histogram_has_four_scores_per_profiled_restaurant(site):
    expected = {
        "A": [5 * 0.5 / 3, 4 * 0.25 / 3, 0, 0],
        "B": [3 * 0.75, 0, 0, 0],
        "C": [0, 0, 0, 0],
    }
    assert collect_sorted_rows(
        serving.aspect_histogram(*site), "business_id", "aspect_no", "score"
    ) == [
        (business, aspect_no, approx(score))
        for business in expected
        for aspect_no, score in enumerate(expected[business], 1)
    ]


def test_top_words_ignore_case_and_stop_words_and_break_ties_by_word(site):
    result_df = text.top_words(*site).filter("business_id IN ('A', 'D')")
    assert collect_sorted_rows(result_df, "rank", "word", "occurrences") == [
        (1, "pizza", 2),
        (2, "cheap", 1),
        (3, "good", 1),
        (4, "patio", 1),
        (5, "table", 1),
    ]


def test_business_text_concatenates_lowercase_texts_in_review_order(site):
    assert collect_sorted_rows(text.business_text(*site))[0] == (
        "A",
        1,
        3,
        "good pizza, the pizza cheap patio table",
    )


def test_searches_rank_by_listed_stars(site):
    rows = collect_sorted_rows(
        searching.visitor_search_batch(*site), "search_id", "rank", "business_id"
    )
    assert rows == [(0, 1, "B"), (0, 2, "A")]


def test_each_search_is_assigned_first_matching_outcome(site):
    assert collect_sorted_rows(searching.visitor_search_outcomes(*site)) == [
        (0, "answered", 5, 3, 3),
        (1, "invalid", 5, 2, 2),
        (2, "unknown_place", 0, 0, 0),
        (3, "no_hit", 5, 0, 0),
        (4, "no_profile", 5, 1, 0),
        (5, "no_hit", 5, 0, 0),
    ]


def test_search_relevance_uses_per_city_bm25(site):
    # Three documents of 6, 2 and 3 tokens; two of them contain "pizza".
    def expected_bm25(term_freq: int, doc_length: int):
        return approx(
            math.log(1.6)
            * 2.2
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * doc_length * 3 / 11))
        )

    result_df = searching.visitor_search_relevance(*site).filter("search_id = 3")
    assert collect_sorted_rows(result_df) == [
        (3, "A", 1, expected_bm25(2, 6)),
        (3, "C", 2, expected_bm25(1, 3)),
    ]


def test_concept_search_matches_hyponyms(site):
    result_df = searching.visitor_search_concepts(*site).filter("search_id = 5")
    assert collect_sorted_rows(result_df) == [(5, "A", 1, 1), (5, "B", 2, 1)]


def test_unmet_demand_distinguishes_exact_match_misses_from_absent_keywords(site):
    assert collect_sorted_rows(searching.unmet_search_demand(*site)) == [
        ("Alton", "AA", "Pizza", 1, 2),
        ("Alton", "AA", "dishes", 1, 0),
    ]


def test_recommendations_exclude_newly_reviewed_business_and_fall_back_to_top_rated(
    site,
):
    result_df = recommending.recommend_with_fallback(*site).filter("user_id = 'u1'")
    assert collect_sorted_rows(result_df) == [
        ("u1", "C", 1, "history", 5 / 3),
        ("u1", "E", 2, "top_rated", None),
    ]


def test_recommendation_reasons_include_only_cooccurring_businesses(site):
    result_df = recommending.recommendation_reasons(*site).filter("user_id != 'u3'")
    assert collect_sorted_rows(result_df) == [
        ("u1", "C", "A", 1, 5 / 3),
        ("u1", "D", "A", 1, 5 / 3),
        ("u2", "B", "A", 1, 4 / 2),
    ]


def test_item_reviewers_are_sorted_by_user_id(site):
    assert collect_sorted_rows(recommending.item_reviewers(*site))[0] == (
        "A",
        1,
        3,
        "u1:1:5,u2:1:4,u3:1:2",
    )


def test_lexicon_coverage_counts_recognized_reviews_and_tokens(site):
    assert collect_sorted_rows(text.lexicon_coverage(*site)) == [
        ("A", 3, 3, 2, 6, 1.0),
        ("B", 1, 1, 1, 2, 1.0),
        ("C", 1, 1, 1, 3, 2 / 3),
        ("D", 1, 0, 0, 1, 0.0),
    ]


def test_holdout_metrics_for_one_user_with_two_targets(spark, tmp_path_factory):
    # u3 is recommended B, D, C. In the holdout period they visit D and E; E is not a candidate.
    holdout_reviews = [
        make_review("u3", business, 4, date="2023-01-01") for business in "ADE"
    ]
    data_dir = write_test_dataset(tmp_path_factory, REVIEWS + holdout_reviews)
    rank_2_discount = 1 / math.log2(3)
    assert collect_sorted_rows(
        recommending.recommend_holdout_metrics(spark, data_dir)
    ) == [
        (1, 1, 0, 0, 0, 0),
        *(
            (k, 1, 1, 1 / k, 0.5, approx(rank_2_discount / (1 + rank_2_discount)))
            for k in range(2, 9)
        ),
    ]


def test_association_rules_require_min_support_and_confidence(spark):
    baskets = ["ABCD"] * 5 + ["AB"] * 5 + ["AC"] * 6 + ["D"]
    reviews = [
        make_review(f"u{user}", business, 3)
        for user, basket in enumerate(baskets)
        for business in basket
    ]
    rules_df = association_rules(
        table(spark, "reviews", reviews), table(spark, "businesses", BUSINESSES)
    )
    assert collect_sorted_rows(rules_df) == [
        ("A", "B", "C", 5, 0.5, approx(0.5 * 16 / 11)),
        ("B", "C", "A", 5, 1.0, 1.0),
    ]
