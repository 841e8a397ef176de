"""Small synthetic corpora for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "two\twords",
    "  two words\n",
    "no break em\x1cfile\x85next \x00 a\x00 a",
    "Émile émile 日本語 🙂🙂 ▁mark",
    "x" * 300,
]
# Column names that the operators use internally.
CLASHING_COLUMNS = """block rows row place n_words n_removed removed_spans n_lines n_dropped lines dropped
document digest component_id n_shingles score lang_pred words length start n_tokens bucket_length
kept group shard vector dimension original c0 _lane _lanes _range ids""".split()
TYPED_VALUES = [
    "TIMESTAMP '2024-01-01'",
    "map('a', array(1.5))",
    "struct(1 AS a, X'00' AS b)",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in words(text)]


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from texts or `(doc_id, text[, lang[, source]])` tuples.

    A plain text gets its zero-based position as its `doc_id`.
    """
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    records = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return spark.createDataFrame(records, SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    typed_cols = {f"extra{i}": expr(value) for i, value in enumerate(TYPED_VALUES)}
    return df.withColumns(
        {name: lit(name) for name in [*CLASHING_COLUMNS, "a.b c"]} | typed_cols
    )
