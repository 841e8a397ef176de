"""Reports built on aspect pairs, review scores and profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    explode_outer,
    expr,
    lag,
    lit,
    percentile_approx,
    year,
)

from platewise.functions.fields import round_score, parse_review_date
from platewise.functions.text import tokenize_letters
from platewise.operators import aspects
from platewise.operators.catalog import (
    locations,
    filter_restaurant_rows,
    filter_restaurants,
)
from platewise.operators.tokens import review_texts
from platewise.plans.joins import lookup, lookup_stored
from platewise.plans.ranking import with_row_number, top_n
from platewise.plans.sizing import shared
from platewise.sources.schemas import ASPECTS, LOCATION

# Food terms that do not identify a specific dish.
GENERIC_FOODS = ("food", "drink")
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of `percentile_approx` is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

_BUSINESS_ASPECT_KEY = ["business_id", "aspect"]


def unpivot_aspects(scores: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the four aspect columns into rows of `aspect` and `score`."""
    return scores.unpivot(list(id_columns), list(ASPECTS), "aspect", "score")


def _opinion_mentions(reviews: DataFrame, lexicon: DataFrame, **kwargs) -> DataFrame:
    valid_reviews = reviews.filter("business_id IS NOT NULL")
    return aspects.mentions(valid_reviews, lexicon, **kwargs).filter(
        "adjective IS NOT NULL"
    )


def net_sentiment(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Aggregate sentiment per business and aspect, accounting for negative scores and negation."""
    polarity_sql = (
        "(adjective.pos_score - adjective.neg_score) * if(adjective.negated, -1, 1)"
    )
    return (
        _opinion_mentions(
            reviews, lexicon, details=["pos_score", "neg_score", "negated"]
        )
        .withColumn("value", expr(polarity_sql))
        .groupBy(_BUSINESS_ASPECT_KEY)
        .agg(
            count("*").alias("pair_count"),
            expr("count_if(value > 0) AS praise_count"),
            expr("count_if(value < 0) AS complaint_count"),
            avg("value").alias("net_score"),
        )
    )


def opinion_words(reviews: DataFrame, lexicon: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` most frequent adjectives per business and aspect."""
    adjective_key = [*_BUSINESS_ASPECT_KEY, "adjective_lemma"]
    counts = (
        _opinion_mentions(reviews, lexicon, details=["lemma"])
        .withColumn("adjective_lemma", col("adjective.lemma"))
        .groupBy("review_id", *adjective_key)
        .count()
        .groupBy(adjective_key)
        .agg(F.sum("count").alias("pair_count"), count("*").alias("review_count"))
    )
    # Each window partition holds at most one row per adjective in the lexicon.
    total_pairs = F.sum("pair_count").over(Window.partitionBy(_BUSINESS_ASPECT_KEY))
    shares = counts.withColumn("share", col("pair_count") / total_pairs)
    ranked = top_n(
        shares, _BUSINESS_ASPECT_KEY, [desc("pair_count"), "adjective_lemma"], n
    )
    return ranked.select(*adjective_key, "rank", "pair_count", "review_count", "share")


def top_dishes(
    reviews: DataFrame, businesses: DataFrame, lexicon: DataFrame, n: int = 5
) -> DataFrame:
    """Return each restaurant's top `n` dishes by review count, with their mean positivity."""
    dishes = (
        aspects.mentions(filter_restaurant_rows(reviews, businesses), lexicon)
        .filter((col("aspect") == "food") & ~col("lemma").isin(*GENERIC_FOODS))
        .groupBy("review_id", "business_id", col("lemma").alias("dish"))
        .agg(
            count("*").alias("mentions"),
            count("adjective").alias("pairs"),
            F.sum("adjective.pos_score").alias("score"),
        )
        .groupBy("business_id", "dish")
        .agg(
            count("*").alias("review_count"),
            F.sum("mentions").alias("mention_count"),
            expr("try_divide(sum(score), sum(pairs)) AS positivity"),
        )
    )
    ranked = top_n(dishes, ["business_id"], [desc("review_count"), "dish"], n)
    return ranked.select(
        "business_id", "dish", "rank", "review_count", "mention_count", "positivity"
    )


def evidence_reviews(reviews: DataFrame, lexicon: DataFrame, n: int = 3) -> DataFrame:
    """Return the `n` most useful reviews with an opinion on each aspect of each business."""
    review_opinions = (
        _opinion_mentions(reviews, lexicon, review_columns=["business_id", "useful"])
        .groupBy(*_BUSINESS_ASPECT_KEY, "review_id", "useful")
        .agg(
            count("*").alias("pair_count"),
            avg("adjective.pos_score").alias("positivity"),
        )
    )
    sort_order = [desc_nulls_last("useful"), desc("pair_count"), "review_id"]
    return top_n(review_opinions, _BUSINESS_ASPECT_KEY, sort_order, n).select(
        *_BUSINESS_ASPECT_KEY, "review_id", "rank", "useful", "pair_count", "positivity"
    )


def yearly_trend(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return mean stars and scores per business and year, with the prior reviewed year's stars."""
    dated_reviews = reviews.withColumn("year", year(parse_review_date()))
    dated_reviews = dated_reviews.dropna(subset=["business_id", "stars", "year"])
    yearly_scores = (
        aspects.review_aspect_scores(dated_reviews, lexicon, "year")
        .groupBy("business_id", "year")
        .agg(
            count("*").alias("review_count"),
            avg("stars").alias("ave_stars"),
            *(avg(aspect).alias(aspect) for aspect in ASPECTS),
        )
    )
    year_window = Window.partitionBy("business_id").orderBy("year")
    return yearly_scores.withColumns(
        {
            "previous_year": lag("year").over(year_window),
            "previous_stars": lag("ave_stars").over(year_window),
        }
    )


def rank_within_city(profiles: DataFrame, businesses: DataFrame) -> DataFrame:
    """Rank restaurants within each city and aspect. Ties share a rank."""
    peer_key = [*LOCATION, "aspect"]
    city_profiles = profiles.dropna().join(
        locations(filter_restaurants(businesses)), "business_id"
    )
    scores = unpivot_aspects(city_profiles, "business_id", *LOCATION).withColumn(
        "level", round_score("score")
    )
    numbered = shared(
        with_row_number(scores, peer_key, [desc("level"), "business_id"], "place")
    )
    ranks = numbered.groupBy(*peer_key, "level").agg(
        F.min("place").cast("int").alias("rank")
    )
    peer_stats = numbered.groupBy(peer_key).agg(
        count("*").alias("peer_count"), avg("score").alias("peer_mean")
    )
    ranked = lookup(
        numbered, lookup(shared(ranks), peer_stats, peer_key), [*peer_key, "level"]
    )
    return ranked.select(
        "business_id", "aspect", *LOCATION, "score", "rank", "peer_count", "peer_mean"
    )


def score_quantiles(
    reviews: DataFrame, businesses: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Compute approximate quantiles of the positive review scores per state and aspect."""
    states = businesses.filter("state IS NOT NULL").select("business_id", "state")
    scores = lookup(
        shared(aspects.review_aspect_scores(reviews, lexicon)), states, "business_id"
    )
    approx_quantiles = percentile_approx(
        "score", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = (
        col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)
    )
    return (
        unpivot_aspects(scores, "state")
        .filter("score > 0")
        .groupBy("state", "aspect")
        .agg(count("*").alias("score_count"), approx_quantiles.alias("quantiles"))
        .select("state", "aspect", "score_count", *quantile_columns)
    )


def lexicon_coverage(
    reviews: DataFrame, stop_words: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Measure how much of each business's review text the lexicon covers.

    Reviews with no lexicon match, such as those in another language, are silently excluded from
    profiles. A business with no `scored_reviews` has no profile and is never served.
    """
    texts = review_texts(reviews.filter("business_id IS NOT NULL"), "business_id")
    tokens = texts.withColumn("word", explode_outer(tokenize_letters("text"))).drop(
        "text"
    )
    tokens = lookup_stored(
        tokens, stop_words.withColumn("stop", lit(True)), "word", "left"
    )
    per_review = lookup_stored(tokens, lexicon, "word", "left").groupBy(
        "review_id", "business_id"
    )
    return (
        per_review.agg(
            expr("count(word) - count(stop) AS tokens"),
            count("lemma").alias("known"),
            count("aspect").alias("mentions"),
        )
        .groupBy("business_id")
        .agg(
            count("*").alias("review_count"),
            expr("count_if(known > 0) AS scored_reviews"),
            expr("count_if(mentions > 0) AS mentioning_reviews"),
            F.sum("tokens").alias("token_count"),
            expr("try_divide(sum(known), sum(tokens)) AS known_share"),
        )
    )
