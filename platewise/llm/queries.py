"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, sha2

from platewise.llm.backoff_scoring import score_leave_one_out
from platewise.llm.jaccard_join import similarity_classes
from platewise.llm.language_id import LanguageProfiles
from platewise.llm.length_buckets import pack_batches
from platewise.llm.line_templates import drop_recurring_lines
from platewise.llm.merge_dropout import PieceModel
from platewise.llm.nearest_neighbours import GraphIndex
from platewise.llm.quality_rules import evaluate_quality
from platewise.llm.substring_dedup import remove_repeated_passages
from platewise.llm.words import word_count, split_words
from platewise.plans.sizing import is_small, repartition_if_small
from platewise.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning a single small file to use all cores."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return (
        repartition_if_small(docs)
        if is_small(docs) and len(docs.inputFiles()) == 1
        else docs
    )


def dropout_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with merge dropout and report whether its token ids round-trip."""
    encoded = PieceModel.load().encode(read_documents(spark, data_dir), verify=True)
    n_tokens = "bigint(coalesce(array_size(ids), 0)) AS n_tokens"
    return encoded.selectExpr("doc_id", n_tokens, "ids", "lossless")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted with 20% of documents held out."""
    docs = read_documents(spark, data_dir)
    held_out = expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")
    profiles = LanguageProfiles.fit(docs.filter(~held_out))
    prediction = profiles.predict("text").alias("nearest")
    predictions_df = docs.select("doc_id", held_out.alias("held_out"), prediction)
    return predictions_df.select("doc_id", "held_out", "nearest.*")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return GraphIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similarity links."""
    return similarity_classes(read_documents(spark, data_dir))


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using trigram counts from all other documents (leave-one-out)."""
    return score_leave_one_out(read_documents(spark, data_dir))


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents from each document's text."""
    return drop_recurring_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes for its language and source."""
    return evaluate_quality(read_documents(spark, data_dir))


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sequence a batch and slot, treating words as tokens."""
    return pack_batches(read_documents(spark, data_dir), word_count("text"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate spans and a digest of the words left after removing them."""
    deduped_df = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(concat_ws(" ", split_words("text")), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest, "removed_spans")
