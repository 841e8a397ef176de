"""Column expressions for tokenizing and splitting text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
    trim,
)

KEYWORD_SEPARATOR = "-"


def tokenize_letters(text: Column | str) -> Column:
    """Lowercase the text and extract `[a-z]+` tokens in order. Other characters are delimiters."""
    return regexp_extract_all(lower(text), lit("[a-z]+"), 0)


def tokenize_whitespace(text: Column | str) -> Column:
    """Lowercase the text and split it on ASCII whitespace, preserving punctuation."""
    return regexp_extract_all(lower(text), lit(r"\S+"), 0)


def split_keywords(keywords: Column | str) -> Column:
    """Split a search query into distinct, non-empty keywords without normalizing them."""
    return array_distinct(array_remove(split(keywords, KEYWORD_SEPARATOR), ""))


def split_and_trim(text: Column | str, separator: str) -> Column:
    """Split on `separator`, trim spaces and return the distinct, non-empty tokens."""
    tokens = transform(split(text, separator), lambda token: trim(token))
    return array_distinct(array_remove(tokens, ""))
