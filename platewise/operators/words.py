"""Word statistics by business and region."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    inline,
    log,
    spark_partition_id,
)

from platewise.functions.fields import round_score
from platewise.operators.catalog import filter_restaurant_rows, filter_restaurants
from platewise.operators.tokens import (
    aggregate_by_business,
    review_texts,
    explode_tokens,
)
from platewise.plans.joins import lookup
from platewise.plans.ranking import with_row_number, page_number, top_n
from platewise.plans.scratch import materialize
from platewise.plans.sizing import needs_more_partitions, repartition_if_small

CLOUD_SIZE = 20
TEXTS_PER_PAGE = 200
# A frequent-items sketch of this size has a count error below 0.04% of the total token count.
TRACKED_WORDS = 10_000


def _word_counts(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    tokens = explode_tokens(texts.select("business_id", "text"), stop_words)
    return tokens.groupBy("business_id", "word").agg(count("*").alias("occurrences"))


def top_words(
    reviews: DataFrame,
    businesses: DataFrame,
    stop_words: DataFrame,
    n: int = CLOUD_SIZE,
) -> DataFrame:
    """Return the `n` most frequent words per restaurant. Reviews are not deduplicated."""
    texts = repartition_if_small(
        filter_restaurant_rows(reviews.select("business_id", "text"), businesses)
    )
    counts = _word_counts(texts, stop_words)
    return top_n(counts, ["business_id"], [desc("occurrences"), "word"], n)


def restaurant_word_counts(
    reviews: DataFrame, businesses: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Count the `occurrences` of each `word` in each restaurant's deduplicated reviews.

    Large inputs are partitioned by restaurant before tokenizing, to avoid shuffling the words.
    """
    if not needs_more_partitions(reviews):
        texts = review_texts(filter_restaurant_rows(reviews, businesses), "business_id")
        return _word_counts(texts, stop_words)

    def count_words(texts: DataFrame) -> DataFrame:
        return _word_counts(
            texts.dropDuplicates(["business_id", "review_id"]), stop_words
        )

    texts = reviews.filter("text IS NOT NULL").select(
        "business_id", "review_id", "text"
    )
    return aggregate_by_business(
        texts, count_words, filter_restaurants(businesses).select("business_id")
    )


def distinctive_words(
    reviews: DataFrame, businesses: DataFrame, stop_words: DataFrame, n: int = 10
) -> DataFrame:
    """Return each restaurant's top `n` words by TF-IDF, among those it has at least twice."""
    counts = materialize(restaurant_word_counts(reviews, businesses, stop_words))
    num_restaurants = counts.select("business_id").distinct().count()
    document_frequencies = counts.groupBy("word").agg(
        count("*").alias("restaurant_count")
    )
    scored = lookup(
        counts.filter("occurrences >= 2"), document_frequencies, "word"
    ).withColumn(
        "score", col("occurrences") * log(num_restaurants / col("restaurant_count"))
    )
    ranked = top_n(scored, ["business_id"], [round_score("score").desc(), "word"], n)
    return ranked.select(
        "business_id", "word", "rank", "occurrences", "restaurant_count", "score"
    )


def approx_top_words(
    reviews: DataFrame,
    businesses: DataFrame,
    stop_words: DataFrame,
    min_share: float = 0.0045,
) -> DataFrame:
    """Return the words that make up approximately `min_share` or more of a state's tokens.

    Each task builds one fixed-size sketch per state, so individual tokens are never shuffled.
    """
    states = businesses.filter("state IS NOT NULL").select("business_id", "state")
    texts = review_texts(lookup(reviews, states, "business_id"), "state")
    max_words = int(2 / min_share)
    sketch_expr = f"approx_top_k(word, {max_words}, {max(TRACKED_WORDS, max_words)})"
    return (
        explode_tokens(texts, stop_words)
        .groupBy("state")
        .agg(count("*").alias("total_tokens"), expr(sketch_expr).alias("frequent"))
        .select(
            "state", inline("frequent").alias("word", "occurrences"), "total_tokens"
        )
        .filter(col("occurrences") >= min_share * col("total_tokens"))
    )


def business_text(reviews: DataFrame, page_size: int = TEXTS_PER_PAGE) -> DataFrame:
    """Concatenate each business's lowercased review texts into pages, ordered by `review_id`.

    Pagination bounds the document size regardless of how many reviews a business has.
    """
    texts = reviews.dropna(subset=["business_id", "text"]).select(
        "business_id", "review_id", "text", spark_partition_id().alias("source")
    )
    # Duplicates are interchangeable. Ordering by source lets range partitioning split them too.
    numbered = with_row_number(texts, ["business_id"], ["review_id", "source"], "place")
    sorted_texts_expr = (
        "sort_array(collect_list(struct(place, lower(text) AS text))).text"
    )
    return numbered.groupBy("business_id", page_number("place", page_size)).agg(
        count("*").cast("int").alias("text_count"),
        expr(f"array_join({sorted_texts_expr}, ' ') AS document"),
    )
