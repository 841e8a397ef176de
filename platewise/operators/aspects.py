"""Aspect sentiment: pair each mention of an aspect with an adjective, and average the results.

The `lexicon` argument is always the output of `lexicon.compile_lexicon`. Windows are partitioned by
review, so popular businesses and heavily duplicated reviews do not cause partition skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    posexplode_outer,
    sha2,
    struct,
    to_json,
    unhex,
)

from platewise.functions.text import tokenize_letters
from platewise.operators.aspect_scoring import score_positivity_map_side
from platewise.operators.lexicon import ADJECTIVE, MENTION, OTHER
from platewise.operators.tokens import repartition_for_tokenization, review_texts
from platewise.plans.joins import lookup_stored
from platewise.plans.sizing import fits_broadcast
from platewise.sources.schemas import ASPECTS

# Tokens that negate an adjective when they occur one or two positions before it; "t" comes from
# contractions such as "wasn't".
NEGATIONS = ("no", "not", "never", "t")

PROFILE_SUMS = ["review_count", "rated_count", "stars", *ASPECTS]

_REVIEW_WINDOW = "OVER (PARTITION BY review_id ORDER BY word_no)"
_RUNNING_WINDOW = (
    "OVER (PARTITION BY review_id ORDER BY word_no ROWS UNBOUNDED PRECEDING)"
)


def known_words(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per token of `text` found in the lexicon, with `word_no` and `negated`."""
    passthrough_columns = [name for name in texts.columns if name != "text"]
    negated_sql = " OR ".join(
        f"get(words, word_no - {offset}) IN {NEGATIONS}" for offset in (1, 2)
    )
    # `posexplode_outer` avoids the implicit empty-array filter, which would re-tokenize the text.
    tokens = (
        texts.select(*passthrough_columns, tokenize_letters("text").alias("words"))
        .select("*", posexplode_outer("words").alias("word_no", "word"))
        .selectExpr(
            *passthrough_columns,
            "word_no",
            "word",
            f"({negated_sql}) IS TRUE AS negated",
        )
    )
    return lookup_stored(tokens, lexicon, "word")


def classify_tokens(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Convert each review with a lexicon match to a sequence of aspect names and opinion words."""
    token_sql = (
        f"if(role = '{OTHER}', NULL, struct(word_no, coalesce(aspect, lemma) AS name))"
    )
    return (
        known_words(review_texts(reviews), lexicon)
        .groupBy("review_id")
        .agg(
            expr("int(count(*)) AS lemma_count"),
            expr(f"int(count_if(role = '{MENTION}')) AS mention_count"),
            expr(f"int(count_if(role = '{ADJECTIVE}')) AS adjective_count"),
            expr(
                f"array_join(sort_array(collect_list({token_sql})).name, ' ') AS sequence"
            ),
        )
    )


def _pair_mentions(
    texts: DataFrame, lexicon: DataFrame, details: Sequence[str]
) -> DataFrame:
    """Pair each mention with an `adjective`: a struct of `pos` and `details`, or null.

    From left to right, each mention is paired with the nearest unpaired adjective with no mention
    in between, preferring the right one on a tie. No sequential pass is needed, because mentions
    only compete for a single adjective between them. A mention that prefers such an adjective pairs
    right if and only if the previous mention did, so a window can forward-fill the direction.

    Each review's first lexicon match is retained even if it is not a mention (with a null
    `aspect`), so that reviews without mentions are not dropped.
    """
    output_columns = [name for name in texts.columns if name != "text"]
    output_columns += ["word_no", "pos", "lemma", "aspect"]
    tokens = known_words(repartition_for_tokenization(texts), lexicon).selectExpr(
        "*",
        f"int(count_if(role != '{OTHER}') {_RUNNING_WINDOW}) AS pos",
        f"row_number() {_RUNNING_WINDOW} = 1 AS opens_review",
    )
    # After filtering to mentions and adjectives, a mention's two candidates are its adjacent rows.
    adjective_sql = f"if(role = '{ADJECTIVE}', struct(pos, {', '.join(details)}), NULL)"
    candidates = tokens.filter(
        f"role IN ('{MENTION}', '{ADJECTIVE}') OR opens_review"
    ).selectExpr(
        *output_columns,
        "opens_review",
        f"lag({adjective_sql}) {_REVIEW_WINDOW} AS before",
        f"lead({adjective_sql}) {_REVIEW_WINDOW} AS after",
        f"lag(aspect IS NOT NULL, 2) {_REVIEW_WINDOW} AS contested",
    )
    pairs_right_sql = """
        CASE WHEN after IS NULL THEN false
             WHEN before IS NULL OR after.pos - pos <= pos - before.pos THEN true
             WHEN contested THEN NULL
             ELSE false END"""
    with_direction = candidates.filter("aspect IS NOT NULL OR opens_review").selectExpr(
        "*",
        f"{pairs_right_sql} AS goes_right",
        f"lag({pairs_right_sql}) IGNORE NULLS {_REVIEW_WINDOW} AS previous_went_right",
    )
    paired_adjective_sql = """
        CASE WHEN coalesce(goes_right, previous_went_right) THEN after
             WHEN contested AND previous_went_right THEN NULL
             ELSE before END"""
    return with_direction.selectExpr(
        *output_columns, f"{paired_adjective_sql} AS adjective"
    )


def mentions(
    reviews: DataFrame,
    lexicon: DataFrame,
    review_columns: Sequence[str] = ("business_id",),
    details: Sequence[str] = ("pos_score",),
) -> DataFrame:
    """Return `pos`, `lemma`, `aspect` and `adjective` for each mention in each distinct review.

    `details` lists the adjective fields to include: lexicon columns or `negated`.
    """
    texts = review_texts(reviews, *review_columns)
    paired = _pair_mentions(texts, lexicon.filter(col("role") != OTHER), details)
    return paired.filter("aspect IS NOT NULL")


def aspect_pairs(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each mention with its paired adjective, if any."""
    return mentions(reviews, lexicon, details=["lemma", "pos_score"]).selectExpr(
        "review_id",
        "business_id",
        "pos AS mention_pos",
        "lemma AS mention_lemma",
        "aspect",
        "adjective.pos AS adjective_pos",
        "adjective.lemma AS adjective_lemma",
        "adjective.pos_score",
    )


def review_positivity(
    reviews: DataFrame, lexicon: DataFrame, *review_columns: str
) -> DataFrame:
    """Return one row per review with a lexicon match, with two columns for each aspect.

    `<aspect>` is the mean positivity of its paired adjectives (0 if there are none), and
    `<aspect>_mentions` is its mention count.
    """
    texts = review_texts(reviews, *review_columns)
    positivity_sql = (
        "coalesce(avg(if(aspect = '{0}', adjective.pos_score, NULL)), 0) AS {0}"
    )
    count_sql = "count_if(aspect = '{0}') AS {0}_mentions"
    measures = [
        expr(sql.format(name))
        for sql in (positivity_sql, count_sql)
        for name in ASPECTS
    ]
    paired = _pair_mentions(texts, lexicon, ["pos_score"])
    return paired.groupBy("review_id", "copies", *review_columns).agg(*measures)


def review_aspect_scores(
    reviews: DataFrame, lexicon: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each review's four aspect positivity scores, multiplied by its stars."""
    columns = ["business_id", "stars", *extra_columns]
    scores = (f"stars * {aspect} AS {aspect}" for aspect in ASPECTS)
    return review_positivity(reviews, lexicon, *columns).selectExpr(
        "review_id", *columns, *scores
    )


def profile_sums(positivity: DataFrame, weight: str) -> DataFrame:
    """Compute the sums for each business's profile, weighting each review by `weight`.

    Decimal arithmetic makes the sums independent of row order, and ensures that retracting a
    review with a weight of -1 cancels its contribution exactly.
    """

    def weighted_sum_sql(value: str) -> str:
        return f"sum(CAST(({weight}) * double({value}) AS DECIMAL(38, 18)))"

    return (
        positivity.filter("business_id IS NOT NULL")
        .groupBy("business_id")
        .agg(
            expr(f"sum({weight}) AS review_count"),
            expr(f"sum(if(stars IS NULL, 0, {weight})) AS rated_count"),
            expr(f"{weighted_sum_sql('stars')} AS stars"),
            *(
                expr(f"{weighted_sum_sql(f'stars * {aspect}')} AS {aspect}")
                for aspect in ASPECTS
            ),
        )
    )


def add_profile_sums(existing: DataFrame, delta: DataFrame) -> DataFrame:
    """Add a delta to the existing `profile_sums` of each business."""
    combined = existing.unionByName(delta)
    return combined.groupBy("business_id").agg(
        *(F.sum(name).alias(name) for name in PROFILE_SUMS)
    )


def profile_means(sums: DataFrame) -> DataFrame:
    """Return `review_count`, `ave_stars` and the four mean scores. Means are null if unrated."""

    def mean(name: str) -> Column:
        return expr(f"try_divide(double({name}), rated_count)")

    means = (mean(aspect).alias(aspect) for aspect in ASPECTS)
    return sums.select(
        "business_id", "review_count", mean("stars").alias("ave_stars"), *means
    )


def profile_from_positivity(positivity: DataFrame) -> DataFrame:
    """Build the `aspect_profile` from precomputed `review_positivity` output."""
    return profile_means(profile_sums(positivity, "copies")).drop("review_count")


def aspect_profile(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute each business's mean stars and mean star-weighted aspect scores.

    Every row with a lexicon match counts, including duplicates; review ids are ignored. An aspect
    with no opinion in a review scores 0. Texts are scored map-side and only partial sums are
    shuffled, unless the lexicon is too large to broadcast.
    """
    valid_reviews = reviews.filter("business_id IS NOT NULL").select(
        "business_id", "stars", "text"
    )
    if fits_broadcast(lexicon):
        return profile_from_positivity(
            score_positivity_map_side(valid_reviews, lexicon).withColumn(
                "copies", lit(1)
            )
        )
    content_hash = unhex(sha2(to_json(struct("*")), 256))
    keyed_reviews = valid_reviews.withColumn("review_id", content_hash)
    return profile_from_positivity(
        review_positivity(keyed_reviews, lexicon, "business_id", "stars")
    )
