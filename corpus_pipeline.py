"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input schema (column names, order and types). The first stage drops
null and blank texts, and the third removes duplicate rows. Other nulls and extra columns pass
through, long texts are never truncated, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from platewise.llm.jaccard_join import drop_near_duplicates
from platewise.llm.language_id import LanguageProfiles, filter_known_languages
from platewise.llm.length_buckets import pack_batches
from platewise.llm.line_templates import drop_recurring_lines
from platewise.llm.queries import read_documents
from platewise.llm.storage import materialize_and_clean_up
from platewise.llm.substring_dedup import remove_repeated_passages
from platewise.llm.words import has_word, word_count


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles on the labelled documents and drop documents that match no profile.

    Unlabelled documents are filtered the same way. If no document has a label, all are dropped.
    """
    return filter_known_languages(docs, LanguageProfiles.fit(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each recurring line from all but the first document that contains it.

    Keeping the first leaves one near-duplicate intact. Documents that lose all words are dropped.
    """
    cleaned_df = drop_recurring_lines(_nest_original_row(docs), keep_first=True)
    return _restore_rows_with_new_text(cleaned_df, "n_dropped")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove any remaining long duplicate passages. Documents that lose all words are dropped."""
    return _restore_rows_with_new_text(
        remove_repeated_passages(_nest_original_row(docs)), "n_removed"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into padded batches without dropping any words."""
    return pack_batches(docs, word_count("text"))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's output is materialized as Parquet,
    and its intermediate tables are then deleted."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Nest the input row in a struct so that columns added by an operator cannot overwrite it."""
    original_row = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", original_row.alias("original"))


def _restore_rows_with_new_text(
    cleaned_df: DataFrame, change_count_col: str
) -> DataFrame:
    """Unnest the original rows with the cleaned text, updating `n_chars` where the text changed."""
    is_changed = col(change_count_col) > 0
    row = col("original").withField("text", col("text"))
    if "n_chars" in cleaned_df.schema["original"].dataType.names:
        n_chars = when(is_changed, length("text")).otherwise(col("original.n_chars"))
        row = row.withField("n_chars", n_chars)
    return (
        cleaned_df.filter(~is_changed | has_word("text"))
        .select(row.alias("row"))
        .select("row.*")
    )
