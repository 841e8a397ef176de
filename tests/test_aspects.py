"""Tests for the lexicon, adjective pairing and keyword search, using hand-computed examples."""

from itertools import product

import pytest

from platewise.operators import aspect_reports, aspects, search
from platewise.operators.lexicon import hypernym_chain
from tests.support import make_review, collect_sorted_rows, table
from tests.test_recommender import LISTINGS

# (business_id, stars, text, expected scores for food, environment, service and price)
SCORED_TEXTS = [
    ("A", 4, "Great pizzas, bad waiter.", (0, 0, 0, 0)),
    ("A", 2, "The pizza was not good", (1, 0, 0, 0)),
    ("A", 4, "Great table table pizza takeout good waiter", (3, 0, 2, 0)),
    ("A", 5, "table", (0, 0, 0, 0)),
    ("A", 1, "zzzz 123", None),
    ("A", 1, None, None),
    ("B", 4, "Pizza great, pizza bad, price cheap", (1.5, 0, 0, 1)),
    ("B", 2, "pizza good waiter takeout great", (1, 0, 1.5, 0)),
    ("B", 3, "Good patio", (0, 1.5, 0, 0)),
    ("C", 5, "zzzz", None),
]


@pytest.fixture(scope="module")
def reviews(spark):
    rows = [
        make_review("u", *row[:3], review_id=f"t{n}")
        for n, row in enumerate(SCORED_TEXTS)
    ]
    return table(spark, "reviews", rows)


def test_lexicon_uses_first_sense_last_hypernym_and_priorities(lexicon):
    rows = collect_sorted_rows(lexicon, "word", "lemma", "role", "aspect", "pos_score")
    entries = {row[0]: row[1:] for row in rows}
    assert entries["pizzas"] == ("pizza", "mention", "food", None)
    assert entries["dishes"] == ("dish", "mention", "food", None)
    assert entries["waiter"] == ("waiter", "mention", "service", None)
    assert entries["patio"] == ("patio", "mention", "environment", None)
    assert entries["table"] == ("table", "other", None, None)
    assert entries["good"] == ("good", "adjective", None, 0.5)
    assert entries["bad"] == ("bad", "adjective", None, 0.0)
    assert entries["takeout"] == ("takeout", "filler", None, None)
    assert entries["ate"] == ("eat", "other", None, None)
    # A morphological exception overrides suffix rules even if its lemma is unknown. Stop words are excluded.
    assert "prices" not in entries and "egg" not in entries


def test_hypernym_chain_has_no_depth_limit_and_stops_at_cycles(spark):
    length, cycle_start = 140, 100
    synsets = table(
        spark, "lex_synsets", [(n, f"w{n}", 0.0, 0.0) for n in range(length + 1)]
    )
    edges = [(n, n + 1, 1) for n in range(length - 1)]
    edges += [(length - 1, cycle_start, 1), (length, length, 1)]
    chain = hypernym_chain(synsets, table(spark, "lex_hypernyms", edges))
    expected = [
        (start, depth, ancestor)
        for start in range(length)
        for depth, ancestor in enumerate(
            [*range(start + 1, length), *range(cycle_start, start)], 1
        )
    ]
    assert collect_sorted_rows(chain, "synset_id", "depth", "ancestor_id") == expected


def test_review_scores(reviews, lexicon):
    scores = aspects.review_aspect_scores(reviews, lexicon).drop("business_id", "stars")
    assert collect_sorted_rows(scores) == [
        (f"t{n}", *row[3]) for n, row in enumerate(SCORED_TEXTS) if row[3]
    ]


def test_profiles_count_reviews_without_a_mention_as_zero(reviews, lexicon):
    assert collect_sorted_rows(aspects.aspect_profile(reviews, lexicon)) == [
        ("A", 3.75, 1, 0, 0.5, 0),
        ("B", 3, 5 / 6, 0.5, 0.5, 1 / 3),
    ]


def reference_aspect_pairs(words: tuple[str, ...]) -> list[tuple[int, int | None]]:
    words_by_pos = dict(enumerate(words, 1))
    unpaired_adjectives = {pos for pos, word in words_by_pos.items() if word == "good"}
    pairs = []
    for mention in (pos for pos, word in words_by_pos.items() if word == "pizza"):
        candidates = [
            p
            for p in unpaired_adjectives
            if "pizza" not in words[min(p, mention) : max(p, mention) - 1]
        ]
        nearest = min(candidates, key=lambda p: (abs(p - mention), -p), default=None)
        unpaired_adjectives.discard(nearest)
        pairs.append((mention, nearest))
    return pairs


def test_window_pairing_matches_greedy_reference_on_all_short_sequences(spark, lexicon):
    sequences = [
        s for n in range(1, 9) for s in product(["pizza", "good", "takeout"], repeat=n)
    ]
    texts = {
        prefix + " ".join(words): words
        for words in sequences
        for prefix in ("", "table ")
    }
    reviews = table(
        spark, "reviews", [{"review_id": text, "text": text} for text in texts]
    )
    result = aspects.aspect_pairs(reviews, lexicon)
    assert set(
        collect_sorted_rows(result, "review_id", "mention_pos", "adjective_pos")
    ) == {
        (text, *pair)
        for text, words in texts.items()
        for pair in reference_aspect_pairs(words)
    }


def test_per_row_scoring_matches_window_scoring_on_all_short_sequences(spark, lexicon):
    words = ["pizza", "PATIO", "good", "great", "takeout"]
    texts = [" ".join(tokens) for n in range(7) for tokens in product(words, repeat=n)]
    texts += ["table", "zzzz"]
    texts += ["good ta\u212aeout pizza great", "sush\u0130 good", "\u00e9pizza good"]
    reviews = table(
        spark, "reviews", [make_review("u", text, 1, text) for text in texts]
    )
    window_scores_df = aspects.review_positivity(
        reviews, lexicon, "business_id", "stars"
    )
    profiles = aspects.aspect_profile(reviews, lexicon)
    assert collect_sorted_rows(profiles) == collect_sorted_rows(
        aspects.profile_from_positivity(window_scores_df)
    )


def test_scoring_does_not_truncate_long_text(spark, lexicon):
    text = "pizza bad zzzz " * 60_000 + "patio great"
    reviews = table(spark, "reviews", [make_review("u", "A", 4, text)])
    scores = aspects.review_aspect_scores(reviews, lexicon)
    assert collect_sorted_rows(scores, "food", "environment") == [(0, 3)]


def test_negation_has_two_word_scope_and_flips_polarity_once(spark, lexicon):
    cases = {
        "pizza wasn't good": -0.5,
        "pizza not zzzz. Good": -0.5,
        "not zzzz pizza good": 0.5,
        "pizza never not good": -0.5,
    }
    reviews = table(
        spark, "reviews", [make_review("u", text, 1, text) for text in cases]
    )
    result = aspect_reports.net_sentiment(reviews, lexicon)
    assert dict(collect_sorted_rows(result, "business_id", "net_score")) == cases


@pytest.mark.parametrize(
    "keywords, k, expected",
    [
        ("pizza", 2, ["B", "A"]),
        ("patio-table", 2, ["B", "A"]),
        (["patio", "so-so"], 2, ["B"]),
        ("Pizza", 2, []),
        ("pizzas", 2, []),
        ("--", 2, []),
        ("zzzz", 1, ["A"]),
        ("pizza", 0, []),
    ],
)
def test_visitor_search(spark, reviews, lexicon, keywords, k, expected):
    businesses = table(spark, "businesses", LISTINGS)
    profiles = aspects.aspect_profile(reviews, lexicon)
    result = search.visitor_top_k(
        businesses, reviews, profiles, "Alton", "AA", keywords, k
    )
    assert [row.businessId for row in result.collect()] == expected
