"""Tests comparing iterative and approximate queries with dense or exact computations."""

import numpy as np
import pandas as pd

from platewise import settings
from platewise.operators.communities import item_communities
from platewise.operators.random_walk import recommend_random_walk
from platewise.queries import recommending, relations, sql, text
from tests.support import (
    connect_duckdb,
    run_reference_sql,
    make_review,
    collect_sorted_rows,
    table,
)


def exact_result(data_dir: str, query_name: str) -> pd.DataFrame:
    return run_reference_sql(data_dir, query_name).to_pandas()


def test_pagerank_matches_closed_form_solution(setup):
    weights = exact_result(setup[1], "item_weights")
    transition = weights.pivot(
        index="item", columns="neighbor", values="weight"
    ).fillna(0)
    size = len(transition)
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transition.to_numpy().T, np.full(size, 0.15 / size)
    )

    scores = relations.item_pagerank(*setup).toPandas().set_index("business_id").score
    assert len(scores) == size
    np.testing.assert_allclose(scores[transition.index], expected, rtol=1e-7)


def test_biases_match_ridge_solution(setup):
    ratings = connect_duckdb(setup[1]).sql(
        "SELECT DISTINCT * FROM reviews WHERE stars BETWEEN 1 AND 5"
    )
    ratings = ratings.df().dropna(subset=["user_id", "business_id"])
    design = pd.get_dummies(
        ratings[["user_id", "business_id"]], prefix=["user", "business"]
    )
    features = design.to_numpy(float)
    mean = ratings.stars.mean()
    ridge_gram = features.T @ features + 5 * np.eye(features.shape[1])
    expected = mean + np.linalg.solve(
        ridge_gram, features.T @ (ratings.stars.to_numpy(float) - mean)
    )

    actual = recommending.rating_biases(*setup).toPandas()
    assert len(actual) == len(expected)
    actual = actual.set_index(actual.kind + "_" + actual.entity_id).loc[design.columns]
    np.testing.assert_allclose(actual.adjusted_stars, expected, rtol=0, atol=1e-7)
    np.testing.assert_array_equal(actual.review_count, features.sum(axis=0))


def test_random_walk_matches_power_iteration(setup):
    data_dir = setup[1]
    counts = (
        exact_result(data_dir, "item_weights")
        .set_index(["item", "neighbor"])
        .cooccurrence.unstack()
    )
    visits = (
        exact_result(data_dir, "rating_matrix")
        .set_index(["user_id", "business_id"])
        .n.unstack()
    )
    businesses = (
        connect_duckdb(data_dir)
        .sql("SELECT business_id, city, state FROM businesses")
        .df()
    )
    actual = recommending.recommend_random_walk(*setup).toPandas().sort_values("rank")
    recs_by_user = dict(list(actual.groupby("user_id")))

    for (city, state), local_users in exact_result(data_dir, "home_location").groupby(
        ["city", "state"]
    ):
        local_ids = businesses[
            (businesses.city == city) & (businesses.state == state)
        ].business_id
        local_ids = counts.index.intersection(local_ids)
        transition = counts.loc[local_ids, local_ids].fillna(0).to_numpy(float)
        transition /= transition.sum(axis=1, keepdims=True)
        restart = visits.loc[local_users.user_id, local_ids].fillna(0).to_numpy()
        scores = restart = restart / restart.sum(axis=1, keepdims=True)
        for _ in range(60):
            scores = (restart + scores @ transition) / 2
        for user_id, user_restart, user_scores in zip(
            local_users.user_id, restart, scores
        ):
            expected = pd.Series(user_scores, local_ids)[
                (user_restart == 0) & (user_scores > 0)
            ]
            user_recs = recs_by_user.pop(user_id, actual[:0])
            assert list(user_recs["rank"]) == list(range(1, min(8, len(expected)) + 1))
            assert user_recs.business_id.is_unique
            np.testing.assert_allclose(user_recs.score, expected.nlargest(8), rtol=1e-9)
            np.testing.assert_allclose(
                user_recs.score, expected[user_recs.business_id], rtol=1e-9
            )
    assert not recs_by_user


def make_business_chain(spark, length: int) -> list:
    """Build review and business tables for a path graph, with one shared reviewer per edge."""
    listings = [
        {"business_id": f"b{n:02d}", "city": "Alton", "state": "AA"}
        for n in range(length)
    ]
    reviews = [
        make_review(f"u{n}", f"b{n + offset:02d}", 3)
        for n in range(length - 1)
        for offset in (0, 1)
    ]
    return [table(spark, "reviews", reviews), table(spark, "businesses", listings)]


def test_random_walk_on_long_chain_returns_full_top_k_at_any_tolerance(spark):
    fine, coarse = (
        recommend_random_walk(*make_business_chain(spark, 40), tolerance=t)
        for t in (1e-14, 0.1)
    )
    first_user_recs = collect_sorted_rows(
        fine.where("user_id = 'u0'"), "rank", "business_id"
    )
    assert first_user_recs == [(rank, f"b{rank + 1:02d}") for rank in range(1, 9)]
    assert fine.count() == coarse.count() == 39 * 8


def test_random_walk_falls_back_to_batched_joins_when_graph_exceeds_task_limit(spark):
    session = spark.newSession()
    session.conf.set(settings.GRAPH_ROWS.key, 5)
    session.conf.set(settings.WAVE_CELLS.key, 20)
    joined = collect_sorted_rows(
        recommend_random_walk(*make_business_chain(session, 6), tolerance=2e-3).drop(
            "business_id"
        )
    )
    tiled = collect_sorted_rows(
        recommend_random_walk(*make_business_chain(spark, 6)).drop("business_id")
    )
    assert [row[:2] for row in joined] == [row[:2] for row in tiled]
    np.testing.assert_allclose(
        [row[2] for row in joined], [row[2] for row in tiled], atol=2e-3
    )


def test_approximate_recommendations_are_close_to_exact_top_k(setup):
    actual = recommending.approx_recommend_top_k(*setup).toPandas()
    top_scores = (
        exact_result(setup[1], "recommend_top_k").groupby("user_id").predicted_stars
    )
    exact = exact_result(setup[1], "eligible_candidates").rename(
        columns={"score": "true"}
    )
    merged = actual.merge(exact, on=["user_id", "business_id"], validate="one_to_one")

    assert len(merged) == len(actual)
    assert merged.groupby("user_id").size().to_dict() == top_scores.size().to_dict()
    assert np.isclose(merged.score, merged.true, rtol=0.25).mean() >= 0.95
    score_gap = top_scores.sum() - merged.groupby("user_id").true.sum()
    assert (score_gap <= 0.1 * top_scores.sum().abs()).mean() >= 0.95


def test_minhash_has_high_recall_for_similar_businesses(setup):
    pairs = exact_result(setup[1], "visitor_overlaps").query(
        "item_a < item_b and smaller_size >= 5"
    )
    pairs = pairs.set_index(["item_a", "item_b"])
    exact = pairs.shared / pairs.united
    actual = relations.approx_similar_items(*setup).toPandas()
    actual = actual.set_index(["item_a", "item_b"]).jaccard

    np.testing.assert_allclose(actual, exact[actual.index])
    assert actual.min() >= 0.15
    assert exact[exact >= 0.25].index.isin(actual.index).mean() >= 0.95


def test_distinct_user_estimates_are_within_tolerance(setup):
    exact = connect_duckdb(setup[1]).sql("""
        SELECT coalesce(b.state, '*') AS state, coalesce(b.city, '*') AS city,
               count(*) AS row_count, count(DISTINCT user_id) AS users
        FROM reviews JOIN businesses b USING (business_id)
        WHERE user_id IS NOT NULL AND b.city IS NOT NULL AND b.state IS NOT NULL
        GROUP BY ROLLUP (b.state, b.city)""").df()
    actual = recommending.approx_reviewer_counts(*setup).toPandas()
    merged = actual.merge(exact)

    assert len(merged) == len(exact) == len(actual)
    assert (
        (merged.reviewers - merged.users).abs() <= np.maximum(0.05 * merged.users, 2)
    ).all()


def test_approximate_top_words_are_within_frequency_error_bounds(setup):
    exact = connect_duckdb(setup[1]).sql(f"""
        SELECT state, word, count(*) AS uses, sum(count(*)) OVER (PARTITION BY state) AS total
        FROM ({sql.get_statement("review_words")}) JOIN businesses USING (business_id)
        WHERE NOT is_stop_word AND state IS NOT NULL
        GROUP BY state, word""").df()
    merged = exact.merge(text.approx_top_words(*setup).toPandas(), how="outer")
    reported = merged[merged.occurrences.notna()]
    omitted = merged[merged.occurrences.isna()]

    assert (reported.total_tokens == reported.total).all()
    assert (
        (reported.occurrences - reported.uses).abs() <= 0.001 * reported.total
    ).all()
    assert (reported.uses >= 0.004 * reported.total).all()
    assert (omitted.uses < 0.005 * omitted.total).all()


def test_approximate_quantiles_are_within_rank_error_bounds(setup):
    states = (
        connect_duckdb(setup[1]).sql("SELECT business_id, state FROM businesses").df()
    )
    scores = exact_result(setup[1], "review_aspect_scores").merge(states)
    scores = scores.melt("state", ["food", "environment", "service", "price"], "aspect")
    groups = scores[scores.value > 0].groupby(["state", "aspect"]).value
    actual = text.approx_aspect_quantiles(*setup).collect()

    assert len(actual) == groups.ngroups
    for row in actual:
        values = np.sort(groups.get_group((row.state, row.aspect)))
        assert row.score_count == len(values)
        for percentile in (25, 50, 75, 95):
            ranks = np.flatnonzero(np.isclose(values, row[f"p{percentile}"])) + 1
            assert (
                np.abs(ranks - percentile / 100 * len(values)).min()
                <= 0.01 * len(values) + 1
            )


def test_communities_group_by_shared_reviewers_not_city_name(any_spark):
    cities = {"north": "Northbank", "south": "Southbank", "far": "Farfield"}
    listings = [
        {"business_id": f"{prefix}{i}", "city": city, "state": "AA"}
        for prefix, city in cities.items()
        for i in range(6)
    ]
    listings.append({"business_id": "far6", "city": "farfield ", "state": "AA"})
    visit_patterns = {
        "northerner": ["north"] * 3 + ["south"] * 2,
        "southerner": ["south"] * 3 + ["north"] * 2,
        "local": ["far"] * 20,
    }
    reviews = [
        make_review(
            f"{cohort}{user}",
            f"{prefix}{(user + offset) % (8 if prefix == 'far' else 6)}",
            4,
        )
        for cohort, prefixes in visit_patterns.items()
        for user in range(12)
        for offset, prefix in enumerate(prefixes)
    ]
    reviews.append(make_review("local0", "north0", 4))

    tables = table(any_spark, "reviews", reviews), table(
        any_spark, "businesses", listings
    )
    actual = item_communities(*tables).collect()
    assert {
        (row.business_id[:-1], row.community_id, row.community_size) for row in actual
    } == {
        ("far", "far0", 8),
        ("north", "north0", 12),
        ("south", "north0", 12),
    }
    assert {row.main_city: row.location_count for row in actual} == {
        "Farfield": 2,
        "Northbank": 2,
    }


def test_community_modularity_exceeds_threshold(spark, sample_dir):
    actual = (
        relations.item_communities(spark, sample_dir)
        .toPandas()
        .set_index("business_id")
    )
    edges = exact_result(sample_dir, "item_weights")
    assert sorted(actual.index) == sorted(edges.item.unique())

    endpoint_labels = [
        actual.community_id[edges[endpoint]].to_numpy()
        for endpoint in ("item", "neighbor")
    ]
    weights = edges.cooccurrence / edges.cooccurrence.sum()
    modularity = (
        weights[endpoint_labels[0] == endpoint_labels[1]].sum()
        - (weights.groupby(endpoint_labels[0]).sum() ** 2).sum()
    )
    assert modularity > 0.2
    assert actual.location_count.max() > 1


def test_disjoint_reviewer_groups_in_one_city_form_separate_communities(spark):
    ids = [f"{prefix}{i}" for prefix in ("east", "west") for i in range(6)]
    listings = [
        {"business_id": business_id, "city": "Alton", "state": "AA"}
        for business_id in ids
    ]
    reviews = [
        make_review(f"{business_id[:4]}{user}", business_id, 4)
        for business_id in ids
        for user in range(5)
    ]
    actual = item_communities(
        table(spark, "reviews", reviews), table(spark, "businesses", listings)
    )
    assert collect_sorted_rows(actual, "business_id", "community_id") == [
        (n, f"{n[:4]}0") for n in ids
    ]
