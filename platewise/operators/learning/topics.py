"""Topic modelling of restaurant reviews with latent Dirichlet allocation (LDA)."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from platewise.operators.learning import SEED
from platewise.operators.words import restaurant_word_counts
from platewise.plans.joins import lookup, lookup_stored
from platewise.plans.ranking import top_n
from platewise.plans.scratch import (
    PLAIN_ENCODING,
    materialize,
    materialize_with,
    scratch_path,
    store,
)
from platewise.plans.sizing import (
    expanding_task_count,
    fits_broadcast,
    needs_more_partitions,
    repartition_if_small,
    stored_bytes,
)

TOPIC_SCHEMA = "business_id STRING, topic INT, share DOUBLE, topic_words STRING"
# Maximum weight of a bursty word (concentrated in few restaurants) relative to an ordinary word.
MAX_TERM_WEIGHT = 16
# Target bytes of stored documents per training task. Each task returns a full topic matrix.
FIT_TASK_BYTES = 32 << 20


def review_topics(
    reviews: DataFrame,
    businesses: DataFrame,
    stop_words: DataFrame,
    num_topics: int = 10,
    words_per_topic: int = 10,
    num_features: int = 1 << 16,
    max_iter: int = 20,
) -> DataFrame:
    """Return each `topic`'s `share` and top words for every restaurant with at least one word.

    A document is all reviews of one restaurant. Words are hashed into `num_features` buckets and
    counts are log-scaled, so a document stays small regardless of the number of reviews.
    Each of the `max_iter` training iterations reads all documents.
    """
    counts = restaurant_word_counts(reviews, businesses, stop_words)
    counts, stats = materialize_with(counts, tokens=F.sum("occurrences"))
    if not stats["tokens"]:
        return reviews.sparkSession.createDataFrame([], TOPIC_SCHEMA)
    is_large = needs_more_partitions(reviews)
    words = _with_term_weights(counts, stats["tokens"], is_large)
    words = materialize(
        words.withColumn("slot", pmod(F.hash("word"), lit(num_features)))
    )

    vectors = _vectorize_documents(counts, words, num_features, is_large)
    lda = LDA(
        k=num_topics,
        seed=SEED,
        maxIter=max_iter,
        subsamplingRate=1.0,
        learningOffset=1,
        topicConcentration=0.01,
    )
    model = lda.fit(_balance_partitions(vectors) if is_large else vectors)
    topic_names = _topic_names(model, words, words_per_topic)
    topic_shares = posexplode(vector_to_array("topicDistribution")).alias(
        "index", "share"
    )
    return (
        model.transform(vectors)
        .select("business_id", topic_shares)
        .withColumn("topic_words", get(lit(topic_names), col("index")))
        .selectExpr("business_id", "index + 1 AS topic", "share", "topic_words")
    )


def _with_term_weights(
    counts: DataFrame, total_tokens: int, is_large: bool
) -> DataFrame:
    """Return each `word` with its term weight in (0, 1] (`emphasis`) and weighted total (`mass`).

    For an evenly distributed word with per-document count o, the mean of o * (o - 1) is the squared
    expected count, which gives a burstiness of 1. Words with higher burstiness indicate topics.
    """
    doc_lengths = counts.groupBy("business_id").agg(
        F.sum("occurrences").alias("length")
    )
    if is_large:
        doc_lengths = materialize(doc_lengths)
        doc_lengths = doc_lengths.hint(
            "broadcast" if fits_broadcast(doc_lengths) else "shuffle_hash"
        )
    concentration = expr(
        "sum(occurrences / length * (occurrences - 1)) / pow(sum(occurrences), 2)"
    )
    squared_burstiness = F.pow(greatest(concentration * total_tokens, lit(1)), 2)
    weight = least(squared_burstiness / MAX_TERM_WEIGHT, lit(1))
    return (
        lookup(counts, doc_lengths, "business_id")
        .groupBy("word")
        .agg(weight.alias("emphasis"), (weight * F.sum(_sublinear_tf())).alias("mass"))
    )


def _sublinear_tf() -> Column:
    return log2("occurrences") + 1


def _vectorize_documents(
    counts: DataFrame, words: DataFrame, num_features: int, is_large: bool
) -> DataFrame:
    """Materialize each restaurant's term weights as a sparse `features` vector."""
    weight = (_sublinear_tf() * col("emphasis")).alias("weight")
    terms = lookup_stored(counts, words, "word").select("business_id", "slot", weight)
    if is_large:
        # Hash collisions within a restaurant are rare, so use one shuffle for both aggregations.
        terms = terms.repartition(expanding_task_count(counts), "business_id")
    bucket_weights = terms.groupBy("business_id", "slot").agg(
        F.sum("weight").alias("weight")
    )
    rows = bucket_weights.groupBy("business_id").agg(
        sort_array(collect_list(struct("slot", "weight"))).alias("cells")
    )
    # MLlib has no expression to build a sparse vector, so write a struct and read it as VectorUDT.
    vector_sql = f"struct(0Y AS type, {num_features} AS size, cells.slot indices, cells.weight values)"
    documents = (rows if is_large else repartition_if_small(rows)).selectExpr(
        "business_id", f"{vector_sql} AS features"
    )
    path = scratch_path(counts.sparkSession, "documents")
    store(documents, path, **PLAIN_ENCODING)
    schema = StructType().add("business_id", "string").add("features", VectorUDT())
    return counts.sparkSession.read.schema(schema).parquet(path)


def _balance_partitions(vectors: DataFrame) -> DataFrame:
    """Repartition evenly to a multiple of the core count, as stragglers delay every iteration."""
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = stored_bytes(vectors) // (num_cores * FIT_TASK_BYTES) + 1
    return vectors.repartition(
        tasks_per_core * num_cores, "business_id"
    ).sortWithinPartitions("business_id")


def _topic_names(model: LDAModel, words: DataFrame, num_words: int) -> list[str]:
    """Return each topic's top words. Words in the same hash bucket split its weight by `mass`."""
    weights = model.topicsMatrix().toArray()
    bucket_weights = pa.table(
        {"slot": np.arange(len(weights)), "weights": list(weights)}
    )
    bucket_totals = words.groupBy("slot").agg(F.sum("mass").alias("slot_mass"))
    scored = (
        words.join(bucket_totals, "slot")
        .join(words.sparkSession.createDataFrame(bucket_weights), "slot")
        .select("*", posexplode("weights").alias("topic", "weight"))
    )
    top_words = top_n(
        scored, ["topic"], [expr("-weight * mass / slot_mass"), "word"], num_words
    )
    name = expr("array_join(sort_array(collect_list(struct(rank, word))).word, ' ')")
    return [
        name
        for _, name in sorted(top_words.groupBy("topic").agg(name).take(model.getK()))
    ]
