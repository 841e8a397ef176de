"""Approximate recommendations stay within tolerance on synthetic cities with long-tailed data."""

import numpy as np
import pandas as pd
import pytest

from platewise.operators import pruned_recommender
from platewise.operators.pruned_recommender import approx_recommend_top_k
from platewise.operators.recommender import Recommender
from platewise.plans.scratch import materialize
from tests.support import assert_same_rows


def city(spark, num_businesses: int, num_users: int, mean_history_length: float = 10):
    """Generate the reviews and businesses tables for a synthetic city.

    History lengths are geometrically distributed, business popularity is proportional to
    rank ** -0.7, and star ratings are uniformly random.
    """
    rng = np.random.default_rng(0)
    user_ids = np.repeat(
        np.arange(num_users), rng.geometric(1 / mean_history_length, num_users)
    )
    popularity = np.arange(1, num_businesses + 1) ** -0.7
    business_ids = rng.choice(
        num_businesses, len(user_ids), p=popularity / popularity.sum()
    )
    stars = rng.integers(1, 6, len(user_ids))
    reviews = {
        "user_id": user_ids.astype(str),
        "business_id": business_ids.astype(str),
        "stars": stars,
    }
    listings = {
        "business_id": np.arange(num_businesses).astype(str),
        "city": "Alton",
        "state": "AA",
    }
    return [
        materialize(spark.createDataFrame(pd.DataFrame(data)))
        for data in (reviews, listings)
    ]


@pytest.mark.parametrize("businesses, users", [(600, 3_000), (6_000, 30_000)])
def test_recommendations_are_within_tolerance_for_every_user(
    spark, monkeypatch, businesses, users
):
    depths = []
    original_proven_lists = pruned_recommender._proven_lists
    monkeypatch.setattr(
        pruned_recommender,
        "_proven_lists",
        lambda *args: depths.append(args[2]) or original_proven_lists(*args),
    )
    tables = city(spark, businesses, users)
    approx_df = materialize(approx_recommend_top_k(*tables))
    recommender = Recommender(*tables)
    exact_pdf = recommender.candidates(8).toPandas()
    merged_pdf = approx_df.toPandas().merge(
        exact_pdf, "left", ["user_id", "business_id"], suffixes=("", "_true")
    )
    unmatched_df = spark.createDataFrame(
        merged_pdf[merged_pdf.score_true.isna()][approx_df.columns], approx_df.schema
    )

    assert depths
    np.testing.assert_allclose(
        *merged_pdf.dropna()[["score", "score_true"]].to_numpy().T
    )
    assert_same_rows(
        unmatched_df.drop("rank"), recommender.model.score(unmatched_df).drop("visited")
    )
    approx_scores = merged_pdf.groupby("user_id").score
    exact_scores = exact_pdf.groupby("user_id").score
    assert approx_scores.size().equals(exact_scores.size())
    assert (approx_scores.sum() >= 0.9 * exact_scores.sum()).all()


def test_recommendations_are_independent_of_size_settings(spark, tight_spark):
    default_df, tight_limits_df = (
        approx_recommend_top_k(*city(session, 150, 400, 5), term_cost=0.25)
        for session in (spark, tight_spark)
    )
    assert_same_rows(default_df, tight_limits_df)
