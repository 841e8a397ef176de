"""Jobs that publish results in storage layouts optimized for their read patterns."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from platewise.operators import catalog, cooccurrence, lexicon, search
from platewise.plans.scratch import materialize, store
from platewise.sources import files, filesystem, schemas

WORD_BUCKETS = 32

_KEYWORD_INDEX = (
    "word STRING, business_id STRING, occurrences BIGINT, review_count BIGINT"
)


def write_reviews_by_state(
    reviews: DataFrame, businesses: DataFrame, folder: str, state: str | None = None
) -> None:
    """Write restaurant reviews to a new `folder`, partitioned by state and year.

    If `state` is given, the folder may exist, and only that state's partitions are overwritten.
    """
    spark = reviews.sparkSession
    df = catalog.restaurant_reviews_by_state(reviews, businesses)
    if state is not None:
        df = df.filter(col("state") == state)
    # Unlike repartition, rebalance lets Spark split a skewed partition into several files.
    df = df.hint("rebalance", "state", "year")
    if state is None:
        df.write.parquet(folder, partitionBy=["state", "year"])
    elif existing_partition := _find_state_folder(spark, folder, state):
        # Dynamic partition overwrite would leave stale partitions for years with no reviews left.
        with files.output_to(spark, existing_partition, replace=True) as target:
            df.drop("state").write.parquet(target, partitionBy=["year"])
    else:
        df.write.parquet(folder, mode="append", partitionBy=["state", "year"])


def _find_state_folder(spark: SparkSession, folder: str, state: str) -> str | None:
    names = filesystem.child_names(spark, folder)
    return next(
        (f"{folder}/{name}" for name in names if unquote(name) == f"state={state}"),
        None,
    )


def read_reviews_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Read the partitioned reviews. Filters on `state` or `year` use partition pruning."""
    schema = f"{schemas.RESTAURANT_REVIEW}, state STRING, year STRING"
    return spark.read.schema(schema).parquet(folder)


def write_item_weights(reviews: DataFrame, folder: str) -> DataFrame:
    """Write the item-to-item model and return the stored table."""
    return store(cooccurrence.item_weights(reviews), folder, compression="zstd")


def write_token_lemmas(
    reviews: DataFrame,
    stop_words: DataFrame,
    senses: DataFrame,
    forms: DataFrame,
    folder: str,
) -> DataFrame:
    """Write the token-to-lemma lookup for the reviews and return the stored table."""
    return store(lexicon.token_lemmas(reviews, stop_words, senses, forms), folder)


def write_lemma_roles(
    senses: DataFrame,
    synsets: DataFrame,
    hypernyms: DataFrame,
    tags: DataFrame,
    folder: str,
) -> DataFrame:
    """Write the lemma-to-role lookup and return the stored table."""
    return store(lexicon.lemma_roles(senses, synsets, hypernyms, tags), folder)


def read_lexicon(spark: SparkSession, lemma_folder: str, role_folder: str) -> DataFrame:
    """Build a lexicon from the stored lemma and role lookups, which may contain manual edits.

    The lexicon covers only tokens from the reviews used to build the lemma lookup.
    """
    tokens = spark.read.parquet(lemma_folder).selectExpr("token AS word", "lemma")
    return materialize(tokens.join(spark.read.parquet(role_folder), "lemma"))


def _bucket(word: Column) -> Column:
    return pmod(xxhash64(word), lit(WORD_BUCKETS))


def write_keyword_index(reviews: DataFrame, folder: str) -> None:
    """Write the keyword index partitioned by word hash and sorted by word within each file.

    Each task writes only its own businesses, so Parquet can dictionary-encode the few ids per file.
    """
    index = search.keyword_index(reviews).withColumn("bucket", _bucket(col("word")))
    index.sortWithinPartitions("bucket", "word").write.parquet(
        folder, partitionBy=["bucket"]
    )


def read_keyword_index(
    spark: SparkSession, folder: str, word: str | None = None
) -> DataFrame:
    """Read the keyword index. If `word` is given, read only its entries from a single partition."""
    index = spark.read.schema(f"{_KEYWORD_INDEX}, bucket BIGINT").parquet(folder)
    if word is not None:
        index = index.filter(
            (col("bucket") == _bucket(lit(word))) & (col("word") == word)
        )
    return index.drop("bucket")


def write_restaurant_cards(cards: DataFrame, folder: str) -> DataFrame:
    """Write one JSON document per restaurant and return the documents as flattened rows."""
    files.write_json(cards, folder)
    cloud_sql = "array_join(transform(words, entry -> entry.word || ':' || entry.occurrences), ',')"
    detail_cols = [name for name in cards.columns if name not in ("scores", "words")]
    stored_cards = cards.sparkSession.read.json(folder, schema=cards.schema)
    return stored_cards.selectExpr(*detail_cols, "scores.*", f"{cloud_sql} AS cloud")


def process_search_log(
    searches: DataFrame,
    businesses: DataFrame,
    reviews: DataFrame,
    profiles: DataFrame,
    quarantine_folder: str,
) -> DataFrame:
    """Return results for the valid searches in a log and quarantine the invalid ones."""
    search.find_invalid_searches(searches).write.parquet(quarantine_folder)
    return search.search_batch(searches, businesses, reviews, profiles)
