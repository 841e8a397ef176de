"""Tokenization and stop word removal for review text."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    first,
    lit,
    posexplode_outer,
    size,
)

from platewise import settings
from platewise.functions.text import tokenize_letters
from platewise.plans.gathering import KeyPartitioner
from platewise.plans.joins import lookup, lookup_stored
from platewise.plans.sizing import expanding_task_count, needs_more_partitions


def deduplicate_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `review_id`, with `columns` and the row count as `copies`.

    Rows sharing an id must be duplicates; they are combined before the shuffle. The result is
    partitioned by `review_id`, so later per-review steps need no further shuffle.
    """
    first_values = (first(name).alias(name) for name in columns)
    return reviews.groupBy("review_id").agg(*first_values, count("*").alias("copies"))


def review_texts(reviews: DataFrame, *columns: str) -> DataFrame:
    """Apply `deduplicate_reviews` to reviews with non-null `text`, keeping `columns` and `text`."""
    return deduplicate_reviews(reviews.filter("text IS NOT NULL"), *columns, "text")


def repartition_for_tokenization(texts: DataFrame) -> DataFrame:
    """Repartition `review_texts` before sorting their tokens, which take far more space."""
    if not needs_more_partitions(texts):
        return texts
    num_partitions = expanding_task_count(texts)
    # Spark would skip a shuffle identical to the previous one and coalesce that one's partitions.
    if num_partitions == int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        num_partitions += 1
    return texts.repartition(num_partitions, "review_id")


def aggregate_by_business(
    texts: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    listings: DataFrame | None = None,
) -> DataFrame:
    """Apply `aggregate_fn`, which must group words within each `business_id`, to `texts`.

    Shuffling whole texts instead of words avoids repeating the business id for every word.
    If `listings` is given, it is inner-joined first to filter the texts and add its columns.
    """
    partitioner = KeyPartitioner(texts, "business_id", expanding_task_count(texts))
    if listings is not None:
        texts = lookup(texts, listings, "business_id")
    return partitioner.apply(texts, aggregate_fn)


def remove_stop_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose `word` is in the materialized `stop_words` table."""
    return lookup_stored(df, stop_words, "word", "left_anti")


def explode_tokens(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Explode `text` into one row per `word`, dropping stop words and keeping other columns."""
    words = texts.withColumn("word", explode(tokenize_letters("text"))).drop("text")
    return remove_stop_words(words, stop_words)


def with_tokens(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Replace each review's `text` with its `word_count` and ordered `tokens`.

    Stop words are removed with an inline array filter, or with a join if the list is very long.
    """
    other_columns = [name for name in texts.columns if name != "text"]
    tokenized = texts.select(*other_columns, tokenize_letters("text").alias("words"))
    inline_limit = settings.INLINE_WORDS.of(texts)
    stop_list = [row.word for row in stop_words.take(inline_limit + 1)]
    if len(stop_list) <= inline_limit:
        tokens = F.filter("words", lambda word: ~word.isin(stop_list))
        return tokenized.select(
            *other_columns, size("words").alias("word_count"), tokens.alias("tokens")
        )

    words = tokenized.select(
        *other_columns, posexplode_outer("words").alias("place", "word")
    )
    flagged = lookup_stored(
        words, stop_words.withColumn("stop", lit(True)), "word", "left"
    )
    token_expr = "if(stop OR word IS NULL, NULL, struct(place, word))"
    return flagged.groupBy(other_columns).agg(
        count("word").cast("int").alias("word_count"),
        expr(f"sort_array(collect_list({token_expr})).word AS tokens"),
    )


def review_tokens(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each review's lower-case tokens as a space-separated string, without stop words."""
    return with_tokens(review_texts(reviews), stop_words).selectExpr(
        "review_id",
        "word_count",
        "size(tokens) AS token_count",
        "array_join(tokens, ' ') AS tokens",
    )
