"""Approximate top-k recommendations using candidate pruning with a bounded error.

A very popular business or a very active user makes every business in a city a candidate for most of
its residents. As in the threshold algorithm (Fagin, Lotem and Naor, PODS 2001), a user's shortlist
holds only the top businesses for each of their features. The sum of the largest pruned term of each
feature is an upper bound on the score of any business outside it. The shortlist is scored exactly,
and is expanded until that bound shows the result is within tolerance.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    when,
)

from platewise import settings
from platewise.operators.recommender import (
    LIST_LENGTH,
    Recommender,
    run_on_ratings_and_locations,
)
from platewise.plans.joins import lookup
from platewise.plans.matching import unpack_column_blocks
from platewise.plans.ranking import check_limit, top_n
from platewise.plans.scratch import materialize, materialize_with
from platewise.plans.sizing import shared
from platewise.sources.schemas import LOCATION

# Depth multiplier for retrying a shortlist that fails its bound check.
WIDENING_FACTOR = 4

_LOCAL_FEATURE_KEY = [*LOCATION, "feature"]
_RESULT_COLUMNS = ["subject AS user_id", "rank", "business_id", "score"]


def approx_recommend_top_k(
    reviews: DataFrame,
    businesses: DataFrame,
    k: int = LIST_LENGTH,
    tolerance: float = 0.1,
    term_cost: float = 16.0,
) -> DataFrame:
    """Return `k` recommendations per user, with `rank` and exact `score`, whose total score is at
    least `1 - tolerance` times that of the true top `k`.

    One shortlist term is assumed to cost as much as scoring `term_cost` businesses in a tile.
    Users whose next shortlist would cost more than scoring their city fall back to exact scoring.
    """
    check_limit(k)
    recommend = partial(
        _recommend_from_shortlists, k=k, tolerance=tolerance, term_cost=term_cost
    )
    return run_on_ratings_and_locations(recommend, reviews, businesses)


def _recommend_from_shortlists(
    reviews: DataFrame,
    businesses: DataFrame,
    k: int,
    tolerance: float,
    term_cost: float,
) -> DataFrame:
    # The features determine the shortlists, so they must not depend on session settings.
    recommender = Recommender(
        reviews,
        businesses,
        long_history=settings.LONG_HISTORY.default,
        busy_business=settings.BUSY_BUSINESS.default,
    )
    targets = shared(recommender.targets())
    user_features = shared(recommender.tastes())
    item_features = materialize(recommender.traits(user_features))

    pending = _with_break_even_depth(user_features, targets, term_cost)
    results, depth = [], max(2 * k, 1)
    while True:
        pending, stats = materialize_with(pending, deepest=F.max("affordable"))
        if (stats["deepest"] or 0) < depth:
            break
        user_features = pending.filter(col("affordable") >= depth)
        blocks = lookup(
            item_features,
            user_features.select(_LOCAL_FEATURE_KEY).distinct(),
            _LOCAL_FEATURE_KEY,
        )
        entries = materialize(
            lookup(unpack_column_blocks(blocks), targets, [*LOCATION, "position"])
        )
        results.append(
            materialize(_proven_lists(user_features, entries, depth, k, tolerance))
        )
        done_users = results[-1].select("subject").distinct()
        pending = lookup(pending, done_users, "subject", "left_anti")
        depth = depth * WIDENING_FACTOR
    results.append(recommender.match(pending, item_features, k))
    return reduce(
        DataFrame.unionByName, (df.selectExpr(_RESULT_COLUMNS) for df in results)
    )


def _with_break_even_depth(
    tastes: DataFrame, targets: DataFrame, term_cost: float
) -> DataFrame:
    """Add `affordable`, the depth up to which a shortlist is cheaper than scoring the whole city.
    Each feature contributes `depth` candidates, and each candidate has one term per feature.
    """
    city_sizes = targets.groupBy(LOCATION).agg(count("*").alias("size"))
    feature_counts = tastes.groupBy(*LOCATION, "subject").agg(
        count("*").alias("features")
    )
    depth = col("size") / (term_cost * F.pow("features", 2))
    depths = lookup(shared(feature_counts), city_sizes, LOCATION).select(
        "subject", depth.alias("affordable")
    )
    return lookup(tastes, depths, "subject")


def _proven_lists(
    tastes: DataFrame, traits: DataFrame, depth: int, k: int, tolerance: float
) -> DataFrame:
    """Return the top `k` for each user whose shortlist at `depth` passes the bound check."""
    normalized = col("value") / col("target_norm")
    ranked = top_n(
        traits, _LOCAL_FEATURE_KEY, [normalized.desc(), desc("position")], depth + 1
    )
    is_shortlisted = col("rank") <= depth
    feature_shortlists = ranked.groupBy(_LOCAL_FEATURE_KEY).agg(
        collect_list(when(is_shortlisted, col("position"))).alias("head"),
        F.max(when(~is_shortlisted, normalized)).alias("left_out"),
    )
    # The bound is null if nothing was pruned. The break-even depth keeps these arrays small.
    users = (
        lookup(tastes, feature_shortlists, _LOCAL_FEATURE_KEY, "left")
        .groupBy(*LOCATION, "subject")
        .agg(
            expr("flatten(collect_list(head)) AS proposed"),
            expr("collect_list(own_position) AS visited"),
            expr("collect_list(struct(feature, weight)) AS tastes"),
            expr("sum(greatest(weight, 0) * left_out) AS bound"),
        )
    )
    terms = users.withColumn(
        "position", explode(array_except("proposed", "visited"))
    ).select(*LOCATION, "subject", "bound", "position", inline("tastes"))
    scores = (
        lookup(shared(terms), traits, [*_LOCAL_FEATURE_KEY, "position"])
        .groupBy("subject", "bound", "position", "business_id", "target_norm")
        .agg(expr("sum(weight * value) / target_norm AS score"))
    )
    top_k = top_n(scores, ["subject"], [desc("score"), desc("position")], k)

    user_window = Window.partitionBy("subject")
    total = F.sum("score").over(user_window)
    max_total = F.sum(greatest("score", "bound")).over(user_window)
    within_tolerance = (count("*").over(user_window) == k) & (
        max_total - total <= tolerance * max_total
    )
    return top_k.withColumn("proven", col("bound").isNull() | within_tolerance).filter(
        "proven"
    )
