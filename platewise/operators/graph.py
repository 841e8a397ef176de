"""Centrality and clustering on the graph of businesses linked by common visitors."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from platewise.operators.cooccurrence import row_totals, with_user_sizes
from platewise.operators.ratings import RATING_COLUMNS, VISIT_KEY, rating_matrix
from platewise.operators.similarity import visitor_sets, distinct_visits
from platewise.plans.components import connected_components
from platewise.plans.joins import lookup
from platewise.plans.overlap import overlapping_pairs
from platewise.plans.scratch import materialize
from platewise.plans.short_ids import run_with_short_ids
from platewise.plans.sizing import shared
from platewise.plans.solver import solve_through_users


def item_pagerank(
    reviews: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute PageRank over the item weights, including self-loops, to a relative `tolerance`.

    With x(a) = N * score(a) / T(a), the fixed point satisfies the symmetric linear system
    T(a) * x(a) - damping * sum of C(a, b) * x(b) = 1 - damping. Solving it takes far fewer passes
    than power iteration. Products with C use the user-item matrix, so C is never built.
    """
    return run_with_short_ids(
        lambda df: _pagerank(df, damping, tolerance), reviews.select(RATING_COLUMNS)
    )


def _pagerank(reviews: DataFrame, damping: float, tolerance: float) -> DataFrame:
    coupling = lit(damping).alias("coupling")
    edges = materialize(rating_matrix(reviews).select(*VISIT_KEY, "n", coupling))
    equations = row_totals(with_user_sizes(edges)).select(
        "business_id",
        col("row_total").alias("diagonal"),
        lit(1 - damping).alias("target"),
        lit((1 - damping) * tolerance).alias("tolerance"),
    )
    solution = solve_through_users(edges, equations)
    score = col("x") * col("diagonal") / solution.count()
    return solution.select("business_id", score.alias("score"))


def item_clusters(
    reviews: DataFrame, min_shared: int = 2, min_jaccard: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Cluster businesses into connected components, linking those with similar visitor sets."""
    visits = materialize(distinct_visits(reviews))
    edges = overlapping_pairs(visitor_sets(visits), min_shared, min_jaccard)
    components = shared(connected_components(edges.select("owner_a", "owner_b")))
    components_with_size = lookup(
        components, components.groupBy("component").count(), "component"
    )
    nodes = visits.selectExpr("business_id AS node").distinct()
    return nodes.join(components_with_size, "node", "left").selectExpr(
        "node AS business_id",
        "coalesce(component, node) AS cluster_id",
        "coalesce(count, 1) AS cluster_size",
    )
