"""Detect markets: communities of businesses that share customers, regardless of listed city.

Co-occurrence is the product of the rating matrix with itself, so communities are detected directly
on the rating matrix by optimizing bipartite modularity (Barber, Physical Review E 76, 2007). Each
iteration is linear in the number of ratings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from platewise.operators.catalog import locations
from platewise.operators.ratings import VISIT_KEY, rating_matrix
from platewise.operators.recommender import run_on_ratings_and_locations
from platewise.plans.components import connected_components
from platewise.plans.joins import SkewedFacts, lookup
from platewise.plans.scratch import LoopScratch, materialize, materialize_with
from platewise.plans.sizing import shared
from platewise.sources.schemas import LOCATION


def item_communities(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each rated business with its community's id, size and most common city.

    Every business starts in its own community; listed cities are ignored. Each iteration assigns
    every user to the community with the highest modularity gain. Each community then merges with
    the one whose user overlap most exceeds chance or, if no merge is possible, individual
    businesses are reassigned. Iteration stops when no label changes. Convergence is guaranteed:
    merges reduce the number of communities, and reassignments either increase modularity or break
    a tie in a fixed direction.
    """
    return run_on_ratings_and_locations(
        _detect_communities, reviews, businesses, business_columns=["community_id"]
    )


def _detect_communities(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    edges, metrics = materialize_with(
        rating_matrix(reviews).select(*VISIT_KEY, "n"), total=F.sum("n")
    )
    total_weight = metrics["total"] or 1
    by_user = SkewedFacts(edges, "user_id")
    by_business = SkewedFacts(edges, "business_id")
    labels = materialize(
        edges.selectExpr("business_id", "business_id AS community").distinct()
    )
    loop = LoopScratch(edges.sparkSession)
    changed = True
    while changed:
        with loop.step():
            user_weights = _community_edge_weights(
                by_business.join_stored(labels), "user_id"
            )
            user_labels = materialize(
                _best_communities(user_weights, "user_id", total_weight).drop("gain")
            )
            business_weights = _community_edge_weights(
                by_user.join_stored(user_labels), "business_id"
            )
            new_labels = _merge_communities(
                business_weights, labels, total_weight
            ) or _best_communities(business_weights, "business_id", total_weight)
            label_comparison, metrics = materialize_with(
                new_labels.join(labels.toDF("business_id", "before"), "business_id"),
                changed=expr("count_if(community != before)"),
            )
            labels, changed = (
                label_comparison.select(labels.columns),
                metrics["changed"],
            )
    return _with_community_summary(
        labels.join(locations(businesses), "business_id", "left")
    )


def _community_edge_weights(edges: DataFrame, node_column: str) -> DataFrame:
    """Sum the rating counts `n` between each node and each `community` on the opposite side."""
    return materialize(
        edges.groupBy(node_column, "community").agg(F.sum("n").alias("n"))
    )


def _best_communities(
    weights: DataFrame, node_column: str, total_weight: int, condition: str = "true"
) -> DataFrame:
    """Select each node's `community` by highest modularity `gain`, in exact integer arithmetic."""
    volumes = weights.groupBy("community").agg(F.sum("n").alias("volume"))
    degrees = weights.groupBy(node_column).agg(F.sum("n").alias("degree"))
    candidates = lookup(
        shared(lookup(weights, volumes, "community")), degrees, node_column
    ).filter(condition)
    gain_sql = f"CAST(n AS DECIMAL(18)) * {total_weight} - CAST(degree AS DECIMAL(18)) * volume"
    best_candidate = expr(f"max(struct({gain_sql} AS gain, community)) AS best")
    return (
        candidates.groupBy(node_column)
        .agg(best_candidate)
        .select(node_column, "best.*")
    )


def _merge_communities(
    weights: DataFrame, labels: DataFrame, total_weight: int
) -> DataFrame | None:
    """Return labels after merging each community with its best neighbor, or None if none gains."""
    edges = lookup(weights, labels.toDF("business_id", "own"), "business_id")
    edges = edges.selectExpr(
        "stack(2, own, community, community, own) AS (own, community)", "n"
    )
    merge_pairs = _best_communities(
        _community_edge_weights(edges, "own"),
        "own",
        2 * total_weight,
        "own != community",
    )
    merge_pairs, metrics = materialize_with(
        merge_pairs.filter("gain > 0"), count=count("*")
    )
    if not metrics["count"]:
        return None
    label_mapping = connected_components(merge_pairs.drop("gain")).toDF(
        "community", "merged"
    )
    return lookup(labels, label_mapping, "community", "left").selectExpr(
        "business_id", "coalesce(merged, community) AS community"
    )


def _with_community_summary(members: DataFrame) -> DataFrame:
    members = materialize(members)
    main_location_sql = (
        "min(if(city IS NULL, NULL, struct(-size, city, state))) AS main"
    )
    communities = (
        members.groupBy("community", *LOCATION)
        .agg(count("*").alias("size"), F.min("business_id").alias("first_id"))
        .groupBy("community")
        .agg(
            F.min("first_id").alias("community_id"),
            F.sum("size").alias("community_size"),
            count("city").alias("location_count"),
            expr(main_location_sql),
        )
    )
    return lookup(members, communities, "community").selectExpr(
        "business_id",
        *LOCATION,
        "community_id",
        "community_size",
        "location_count",
        "main.city AS main_city",
        "main.state AS main_state",
    )
