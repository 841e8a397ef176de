"""Association rules of the form: users who rated restaurants A and B also rated C."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, sort_array

from platewise.operators.catalog import filter_restaurant_rows
from platewise.operators.cooccurrence import PAIR_KEY
from platewise.operators.similarity import visitor_sets, distinct_visits
from platewise.plans.joins import lookup, tiled_join
from platewise.plans.overlap import overlapping_pairs
from platewise.plans.scratch import materialize
from platewise.plans.sizing import shared


def association_rules(
    reviews: DataFrame,
    businesses: DataFrame,
    min_support: int = 5,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine all rules (`item_a`, `item_b`) -> `consequent`, with support, confidence and lift.

    Frequent pairs and then frequent triples are found by overlap joins, so no basket is expanded
    into all its subsets. FP-growth has no itemset length limit, so a few users with long,
    overlapping histories would make it enumerate exponentially many itemsets.
    """
    baskets = materialize(distinct_visits(filter_restaurant_rows(reviews, businesses)))
    basket_count = baskets.select("user_id").distinct().count()
    item_counts = shared(baskets.groupBy("business_id").count())
    pairs = overlapping_pairs(visitor_sets(baskets), min_support)
    pairs = materialize(
        pairs.select("owner_a", "owner_b", "shared").toDF(*PAIR_KEY, "pair_support")
    )

    candidate_rules = _frequent_triples(
        baskets, pairs, item_counts, min_support
    ).selectExpr(
        "support", "stack(3, a, b, c, a, c, b, b, c, a) AS (item_a, item_b, consequent)"
    )
    rules = (
        lookup(shared(candidate_rules), pairs, PAIR_KEY)
        .withColumn("confidence", col("support") / col("pair_support"))
        .filter(col("confidence") >= min_confidence)
    )
    lift = col("confidence") * basket_count / col("count")
    return lookup(
        shared(rules), item_counts.toDF("consequent", "count"), "consequent"
    ).select(*PAIR_KEY, "consequent", "support", "confidence", lift.alias("lift"))


def _frequent_triples(
    baskets: DataFrame, pairs: DataFrame, item_counts: DataFrame, min_support: int
) -> DataFrame:
    """Return frequent triples as sorted items `a`, `b` and `c`, with their `support`.

    Each triple is found once, as a frequent pair in the baskets containing its least frequent item.
    """
    for side in "ab":
        pairs = lookup(
            pairs, item_counts.toDF(f"item_{side}", f"count_{side}"), f"item_{side}"
        )
    anchored_pairs = pairs.selectExpr(
        "if(count_a <= count_b, item_a, item_b) AS anchor",
        "if(count_a <= count_b, item_b, item_a) AS owner",
    )
    anchor_users = baskets.selectExpr("business_id AS anchor", "user_id AS element")
    candidates = shared(
        tiled_join(materialize(anchored_pairs), anchor_users, ["anchor"])
    )
    common_users = materialize(
        lookup(candidates, visitor_sets(baskets), ["owner", "element"])
    )
    triples = overlapping_pairs(common_users, min_support, within=["anchor"])
    triples = triples.withColumn(
        "ids", sort_array(array("anchor", "owner_a", "owner_b"))
    )
    return triples.selectExpr(
        "ids[0] AS a", "ids[1] AS b", "ids[2] AS c", "shared AS support"
    )
