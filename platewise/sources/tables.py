"""Readers for the tables in a data folder, each stored as a `<name>.parquet` file or folder."""

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from platewise.plans.scratch import materialize
from platewise.sources import filesystem, schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from Parquet footers.

    If the `stop_words` table is missing, fall back to Spark's default English stop words.
    """
    path = table_path(folder, name)
    schema = schemas.TABLES[name]
    if name == "stop_words" and not filesystem.exists(spark, path):
        default_stop_words = StopWordsRemover.loadDefaultStopWords("english")
        return materialize(
            spark.createDataFrame([(word,) for word in default_stop_words], schema)
        )
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


@dataclass(frozen=True)
class WordTables:
    """Lexicon tables used by all text analysis. Their size is independent of review volume."""

    senses: DataFrame
    synsets: DataFrame
    hypernyms: DataFrame
    tags: DataFrame
    forms: DataFrame
    stop_words: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "WordTables":
        names = (
            "lex_senses",
            "lex_synsets",
            "lex_hypernyms",
            "lex_tags",
            "lex_forms",
            "stop_words",
        )
        return cls(*read_tables(spark, folder, *names))
