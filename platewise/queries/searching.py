"""Queries over the visitor search log."""

from pyspark.sql import DataFrame, SparkSession

from platewise.jobs import publish
from platewise.operators import lexicon, search
from platewise.plans.scratch import scratch_path
from platewise.queries.inputs import (
    load_known_tokens,
    load_profiled_businesses,
    load_profiles,
)
from platewise.sources.tables import read_table, read_tables


def _read_search_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "visitor_searches", "businesses", "reviews")


def keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the inverted index from review words to businesses."""
    index_path = scratch_path(spark, "keyword-index")
    publish.write_keyword_index(read_table(spark, data_dir, "reviews"), index_path)
    return publish.read_keyword_index(spark, index_path)


def visitor_search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated matches for each search in the log."""
    tables = _read_search_inputs(spark, data_dir)
    quarantine_path = scratch_path(spark, "unanswerable")
    return publish.process_search_log(
        *tables, load_profiles(spark, data_dir), quarantine_path
    )


def visitor_search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count for each search, with a reason when there are no matches."""
    tables = _read_search_inputs(spark, data_dir)
    return search.search_outcomes(*tables, load_profiled_businesses(spark, data_dir))


def unmet_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keywords with no matches in a city, and whether misspelling is the cause."""
    return search.unmet_demand(*_read_search_inputs(spark, data_dir))


def visitor_search_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurants whose reviews are most relevant to each search."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return search.search_by_relevance(*_read_search_inputs(spark, data_dir), stop_words)


def visitor_search_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurants whose reviews mention each search's concepts or their hyponyms."""
    senses, *taxonomy_tables = read_tables(
        spark, data_dir, "lex_senses", "lex_synsets", "lex_hypernyms"
    )
    return search.search_by_concept(
        *_read_search_inputs(spark, data_dir),
        load_known_tokens(spark, data_dir),
        senses,
        lexicon.hypernym_chain(*taxonomy_tables),
    )
