"""Business and user similarity based on co-occurrence, cosine and Jaccard measures."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, count_if, desc, expr, lit

from platewise import settings
from platewise.operators import aspects
from platewise.operators.catalog import (
    locations,
    filter_restaurant_rows,
    filter_restaurants,
)
from platewise.operators.cooccurrence import with_user_sizes
from platewise.operators.ratings import VISIT_KEY, rating_matrix, usable_ratings
from platewise.plans import kernels
from platewise.plans.joins import explode_range, lookup, tiled_join
from platewise.plans.matching import match_in_city, pack_column_blocks, with_positions
from platewise.plans.overlap import overlapping_pairs
from platewise.plans.scratch import materialize, materialize_with
from platewise.plans.sizing import shared, repartition_if_small
from platewise.sources.schemas import LOCATION

# 6 * 16 LSH bands of two MinHash values find a pair of similarity 0.25 with over 99% probability.
_BAND_GROUPS = 6
_BANDS_PER_GROUP = 16


def distinct_visits(reviews: DataFrame) -> DataFrame:
    """Return the distinct user-business pairs with a usable rating."""
    return usable_ratings(reviews).select(VISIT_KEY).distinct()


def visitor_sets(visits: DataFrame) -> DataFrame:
    """Represent each business as a set of visitors, in the input schema of `overlapping_pairs`."""
    return visits.selectExpr(
        "business_id AS owner", "user_id AS element", "1 AS weight"
    )


def similar_restaurants(
    reviews: DataFrame, businesses: DataFrame, n: int = 10
) -> DataFrame:
    """Return each restaurant's top `n` neighbors in the same city by co-occurrence."""
    matrix = shared(with_user_sizes(shared(rating_matrix(reviews))))
    positions = with_positions(locations(filter_restaurants(businesses)))
    totals = matrix.groupBy("business_id").agg(
        expr("sum(n * user_rows) AS row_total"),
        (count("*") > settings.TILE_ROWS.of(matrix)).alias("oversized"),
    )
    restaurants = positions.join(totals, "business_id")
    restaurants, metrics = materialize_with(
        restaurants, oversized=count_if("oversized")
    )
    visits = materialize(
        lookup(matrix.select(*VISIT_KEY, "n"), restaurants, "business_id")
    )
    matches = _match_similar_businesses(
        visits.selectExpr("*", "user_id AS feature", "n AS value", "1D AS norm"),
        n,
        oversized=col("oversized") if metrics["oversized"] else None,
    )
    denominators = restaurants.selectExpr("business_id AS subject", "row_total")
    return matches.join(denominators, "subject").selectExpr(
        "subject AS item",
        "business_id AS neighbor",
        "rank",
        "bigint(product) AS cooccurrence",
        "product / row_total AS weight",
    )


def similar_by_dishes(
    reviews: DataFrame, businesses: DataFrame, lexicon: DataFrame, n: int = 5
) -> DataFrame:
    """Return each restaurant's top `n` same-city neighbors by Jaccard similarity of food mentions."""
    food_mentions = aspects.known_words(
        repartition_if_small(
            filter_restaurant_rows(reviews.select("business_id", "text"), businesses)
        ),
        lexicon.filter("aspect = 'food'"),
    )
    # Each collected list is bounded by the size of the lexicon.
    dish_sets = (
        food_mentions.select("business_id", "lemma")
        .distinct()
        .groupBy("business_id")
        .agg(collect_list("lemma").alias("dishes"))
    )
    positions = with_positions(
        locations(filter_restaurants(businesses)), desc("business_id")
    )
    features = positions.join(dish_sets, "business_id").selectExpr(
        *positions.columns,
        "explode(dishes) AS feature",
        "1 AS value",
        "size(dishes) AS norm",
    )
    return _match_similar_businesses(
        materialize(features), n, measure=kernels.jaccard
    ).selectExpr(
        "subject AS business_id",
        "business_id AS neighbor_id",
        "rank",
        "bigint(product) AS shared_dishes",
        "score AS jaccard",
    )


def _match_similar_businesses(features: DataFrame, n: int, **options) -> DataFrame:
    """Find each business's top `n` same-city matches from rows of `feature`, `value` and `norm`."""
    subject_features = features.withColumnsRenamed(
        {
            "business_id": "subject",
            "norm": "subject_norm",
            "value": "weight",
            "position": "own_position",
        }
    )
    target_blocks = pack_column_blocks(features, ["feature"])
    targets = features.selectExpr(
        *LOCATION, "business_id", "position", "norm AS target_norm"
    )
    return match_in_city(
        subject_features, target_blocks, targets.distinct(), n, **options
    )


def item_cosine_similarity(reviews: DataFrame, min_shared: int = 3) -> DataFrame:
    """Compute cosine similarity of mean ratings for businesses sharing at least `min_shared` users."""
    set_columns = "business_id AS owner", "user_id AS element", "star_sum / n AS weight"
    ratings = materialize(rating_matrix(reviews).selectExpr(*set_columns))
    norms = ratings.groupBy("owner").agg(expr("sqrt(sum(weight * weight)) AS length"))
    pairs = overlapping_pairs(ratings, min_shared)
    for side in "ab":
        join_key = f"owner_{side}"
        pairs = lookup(shared(pairs), norms.toDF(join_key, f"length_{side}"), join_key)
    return pairs.selectExpr(
        "owner_a AS item_a",
        "owner_b AS item_b",
        "shared AS shared_users",
        "try_divide(product, length_a * length_b) AS cosine",
    )


def similar_users(
    reviews: DataFrame, min_shared: int = 3, min_jaccard: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return all user pairs whose rated businesses meet the overlap and Jaccard thresholds."""
    histories = distinct_visits(reviews).selectExpr(
        "user_id AS owner", "business_id AS element", "1 AS weight"
    )
    return overlapping_pairs(histories, min_shared, min_jaccard).selectExpr(
        "owner_a AS user_a",
        "owner_b AS user_b",
        "shared AS shared_businesses",
        "jaccard",
    )


def approx_similar_items(
    reviews: DataFrame, min_visitors: int = 5, min_jaccard: float = 0.2
) -> DataFrame:
    """Find businesses with similar visitors by MinHash LSH, then compute exact Jaccard similarity.

    A few pairs near the threshold may be missed.
    """
    visits = shared(distinct_visits(reviews))
    sizes = visits.groupBy("business_id").agg(count("*").alias("size"))
    visits = materialize(
        lookup(visits, sizes.filter(col("size") >= min_visitors), "business_id")
    )
    buckets = materialize(_minhash_buckets(visits))
    candidates = (
        tiled_join(
            buckets.selectExpr("bucket", "business_id", "size"),
            buckets.selectExpr(
                "bucket", "business_id AS larger", "size AS larger_size"
            ),
            ["bucket"],
        )
        .filter("size < larger_size OR (size = larger_size AND business_id < larger)")
        .filter(col("size") >= min_jaccard * col("larger_size"))
        .selectExpr("business_id", "larger", "size + larger_size AS sizes")
        .distinct()
    )
    probes = lookup(shared(candidates), visits.select(VISIT_KEY), "business_id")
    larger_item_visits = visits.selectExpr("user_id", "business_id AS larger")
    return (
        lookup(shared(probes), larger_item_visits, ["user_id", "larger"], "left_semi")
        .groupBy("business_id", "larger", "sizes")
        .count()
        .selectExpr(
            "least(business_id, larger) AS item_a",
            "greatest(business_id, larger) AS item_b",
            "count / (sizes - count) AS jaccard",
        )
        .filter(col("jaccard") >= min_jaccard)
    )


def _minhash_buckets(visits: DataFrame) -> DataFrame:
    """Assign businesses to LSH buckets, keyed by the two users each band's MinHashes select.

    Bands that select the same user twice are skipped. Otherwise, a user who rates every business
    would put all businesses with few visitors into one bucket.
    """
    # The high 32 bits order the users by hash; the low 32 bits identify the user with the minimum.
    minhash_template = "min(shiftleft(xxhash64(user, band_group, {0}), 32) | user) & 4294967295 AS pick_{0}"
    signatures = (
        repartition_if_small(visits)
        .withColumn("user", expr("shiftrightunsigned(xxhash64(user_id), 32)"))
        .withColumn("band_group", explode_range(lit(_BAND_GROUPS)))
        .groupBy("business_id", "size", "band_group")
        .agg(*(expr(minhash_template.format(i)) for i in range(2 * _BANDS_PER_GROUP)))
    )
    columns = ", ".join(f"pick_{i}" for i in range(2 * _BANDS_PER_GROUP))
    return (
        signatures.selectExpr(
            "business_id", "size", f"stack({_BANDS_PER_GROUP}, {columns}) AS (a, b)"
        )
        .filter("a != b")
        .selectExpr(
            "business_id",
            "size",
            "shiftleft(least(a, b), 32) | greatest(a, b) AS bucket",
        )
        .distinct()
    )
