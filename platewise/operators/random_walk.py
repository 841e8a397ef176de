"""Recommendations from a random walk with restart within each user's home city.

A target's `reach` from a business is its personalized PageRank for a walk starting there. It equals
`restart` at the target itself, plus `1 - restart` times the mean reach after one step. A user's
score is the mean reach from the businesses they visited. Each step goes from businesses to users
and back through the sparse ratings, so neither business pairs nor a dense city matrix is stored.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from platewise import settings
from platewise.operators import ratings
from platewise.operators.catalog import locations
from platewise.operators.ratings import VISIT_KEY
from platewise.operators.recommender import LIST_LENGTH, run_on_ratings_and_locations
from platewise.operators.walk_tile import score_column_block
from platewise.plans.components import connected_components
from platewise.plans.joins import explode_range, fan_out_join, lookup
from platewise.plans.ranking import check_limit, top_n
from platewise.plans.scratch import (
    LoopScratch,
    materialize,
    materialize_with,
    scratch_path,
    scratch_scope,
    store,
)
from platewise.plans.sizing import shared, task_count
from platewise.sources.schemas import LOCATION

_USER_CITY_KEY = ["user_id", *LOCATION]


def recommend_random_walk(
    reviews: DataFrame,
    businesses: DataFrame,
    k: int = LIST_LENGTH,
    restart: float = 0.5,
    tolerance: float = 1e-14,
) -> DataFrame:
    """Return each user's top `k` unvisited home-city businesses for a walk from their visited ones.

    Steps follow co-occurrence within the city, so the walk also reaches businesses any number of
    hops away that share no visitor with the user's. Scores are accurate to within `tolerance`.
    """
    check_limit(k)
    if not (0 < restart < 1 and tolerance > 0):
        raise ValueError(
            "the restart must lie between 0 and 1, and the tolerance above 0"
        )
    recommend = partial(_run_random_walk, k=k, restart=restart, tolerance=tolerance)
    return run_on_ratings_and_locations(recommend, reviews, businesses)


def _run_random_walk(
    reviews: DataFrame, businesses: DataFrame, k: int, restart: float, tolerance: float
) -> DataFrame:
    fits_in_task = col("ratings") <= settings.GRAPH_ROWS.of(reviews)
    cells_per_row = col("size") * col("size") / col("ratings")
    visits, stats = materialize_with(
        _with_components(reviews, businesses),
        cells=F.sum(when(~fits_in_task, cells_per_row)),
    )
    num_batches = math.ceil((stats["cells"] or 0) / settings.WAVE_CELLS.of(visits))
    scores = reduce(
        DataFrame.unionByName,
        _score_by_joins(
            visits.filter(~fits_in_task), num_batches, k, restart, tolerance
        ),
        _score_in_tiles(visits.filter(fits_in_task), k, restart, tolerance),
    )
    return _top_k_per_user(scores, k).select("user_id", "rank", "business_id", "score")


def _top_k_per_user(scores: DataFrame, k: int) -> DataFrame:
    return top_n(scores, ["user_id"], [desc("score"), desc("business_id")], k)


def _with_components(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each visit with its connected component within the city (`graph`) and the component's
    business count (`size`) and row count (`ratings`). A walk covers exactly its own component.
    """
    located = lookup(
        shared(ratings.rating_matrix(reviews)), locations(businesses), "business_id"
    )
    located = materialize(located)
    hub = F.min("business_id").alias("hub")
    is_single_visit = expr("count(*) = 1 AS lone")
    user_cities = located.groupBy(_USER_CITY_KEY).agg(
        F.sum("n").alias("n"), hub, is_single_visit
    )
    homes = ratings.home_location(user_cities).select(
        *_USER_CITY_KEY, lit(True).alias("at_home")
    )
    user_cities = (
        user_cities.drop("n")
        .join(homes, _USER_CITY_KEY, "left")
        .fillna(False, ["at_home"])
    )
    visits = materialize(
        _merge_single_visit_nonresidents(
            shared(lookup(located, user_cities, _USER_CITY_KEY))
        )
    )
    components = connected_components(visits.select("business_id", "hub")).toDF(
        "hub", "part"
    )
    visits = shared(
        lookup(visits, components, "hub", "left").selectExpr(
            *VISIT_KEY, "n", "at_home", "coalesce(part, hub) AS graph"
        )
    )
    size_aggs = count_distinct("business_id").alias("size"), count("*").alias("ratings")
    return lookup(visits, visits.groupBy("graph").agg(*size_aggs), "graph")


def _merge_single_visit_nonresidents(visits: DataFrame) -> DataFrame:
    """Merge non-residents who visited only one business in a city into one user per business.

    Each contributes only the square of their `n` to the business's co-occurrence with itself.
    Merging stops a popular business from growing its city's graph with the site's whole user base.
    """
    is_mergeable = expr("lone AND NOT at_home")
    merged = (
        visits.filter(is_mergeable)
        .groupBy("business_id", "hub", "at_home")
        .agg(F.min("user_id").alias("user_id"), expr("sqrt(sum(n * n)) AS n"))
    )
    return visits.filter(~is_mergeable).select(merged.columns).unionByName(merged)


def _score_in_tiles(
    visits: DataFrame, k: int, restart: float, tolerance: float
) -> DataFrame:
    """Score each block of targets (`shelf`) in a single task that holds the component's ratings."""
    num_blocks = ceil(col("size") / settings.PANEL_WIDTH.of(visits))
    return (
        visits.withColumn("shelf", explode_range(num_blocks))
        .withColumn(
            "on_shelf", pmod(xxhash64("business_id"), num_blocks) == col("shelf")
        )
        .select("graph", "shelf", *VISIT_KEY, "n", "at_home", "on_shelf")
        .repartition(4 * task_count(visits), "graph", "shelf")
        .groupBy("graph", "shelf")
        .applyInArrow(
            lambda tile: score_column_block(tile, k, restart, tolerance),
            "user_id string, business_id string, score double",
        )
    )


def _score_by_joins(
    visits: DataFrame, num_batches: int, k: int, restart: float, tolerance: float
) -> Iterator[DataFrame]:
    """Yield each user's top `k` scores per batch of targets, for components too large for a task.

    Joins propagate each business's residual (`arrived`) until the error is within `tolerance`.
    """
    if not num_batches:
        return
    spark = visits.sparkSession
    user_key = ["graph", "user_id"]
    edges = shared(
        lookup(visits, visits.groupBy(user_key).agg(F.sum("n").alias("own")), user_key)
    )
    nodes = edges.groupBy("graph", "business_id").agg(expr("sum(n * own) AS degree"))
    edges = materialize(lookup(edges, nodes, ["graph", "business_id"]))

    def propagate_to_users(state: DataFrame, value_col: str) -> DataFrame:
        terms = fan_out_join(edges, state, ["business_id"])
        grouped = terms.groupBy(*user_key, "at_home", "own", "target")
        visited = expr("any(business_id = target) AS visited")
        return grouped.agg(expr(f"sum(n * {value_col}) AS value"), visited)

    for batch in range(num_batches):
        path = scratch_path(spark, "wave")
        loop = LoopScratch(spark)
        with scratch_scope(spark):
            targets = nodes.filter(
                pmod(xxhash64("business_id"), lit(num_batches)) == batch
            )
            targets = materialize(targets.selectExpr("graph", "business_id AS target"))
            initial_sql = f"if(business_id = target, {restart}D, 0D)"
            state = fan_out_join(materialize(nodes), targets, ["graph"]).selectExpr(
                "business_id",
                "target",
                f"{initial_sql} AS reach",
                f"{initial_sql} AS arrived",
            )
            state, max_residual = materialize(state), restart
            while max_residual * (1 - restart) / restart > tolerance:
                with loop.step():
                    user_residuals = shared(
                        propagate_to_users(state, "arrived").select(
                            *user_key, "target", "value"
                        )
                    )
                    delta_sql = f"{1 - restart}D * n * value / degree"
                    updates = fan_out_join(edges, user_residuals, user_key).selectExpr(
                        "business_id",
                        "target",
                        f"{delta_sql} AS reach",
                        f"{delta_sql} AS arrived",
                    )
                    sums = F.sum("reach").alias("reach"), F.sum("arrived").alias(
                        "arrived"
                    )
                    combined = updates.unionByName(
                        state.drop("arrived"), allowMissingColumns=True
                    )
                    state, stats = materialize_with(
                        combined.groupBy("business_id", "target").agg(*sums),
                        most=F.max("arrived"),
                    )
                    max_residual = stats["most"] or 0
            scores = propagate_to_users(state, "reach").filter(
                "at_home AND NOT visited"
            )
            scores = scores.selectExpr(
                "user_id", "target AS business_id", "value / own AS score"
            )
            top_k = store(_top_k_per_user(scores, k).drop("rank"), path)
        yield top_k
