"""Text analysis queries: word statistics, lexicon lookups and aspect sentiment."""

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.fields import is_restaurant
from platewise.jobs import publish
from platewise.operators import aspect_reports, aspects, lexicon, tokens, words
from platewise.plans.scratch import scratch_path
from platewise.queries.inputs import (
    load_lexicon,
    load_profiles,
    read_reviews_and_businesses,
    load_reviews_and_lexicon,
)
from platewise.sources.tables import read_table, read_tables


def _read_word_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "reviews", "businesses", "stop_words")


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review into lowercase words and remove stop words."""
    return tokens.review_tokens(*read_tables(spark, data_dir, "reviews", "stop_words"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top words for each restaurant's word cloud."""
    return words.top_words(*_read_word_inputs(spark, data_dir))


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that distinguish each restaurant from the others."""
    return words.distinctive_words(*_read_word_inputs(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words per state using a sketch."""
    return words.approx_top_words(*_read_word_inputs(spark, data_dir))


def business_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all review text for each business, paginated."""
    return words.business_text(read_table(spark, data_dir, "reviews"))


def token_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lookup table from each review token to its lemma."""
    tables = read_tables(
        spark, data_dir, "reviews", "stop_words", "lex_senses", "lex_forms"
    )
    return publish.write_token_lemmas(*tables, scratch_path(spark, "token-lemmas"))


def hypernym_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hypernym chain of each synset."""
    return lexicon.hypernym_chain(
        *read_tables(spark, data_dir, "lex_synsets", "lex_hypernyms")
    )


def lemma_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lookup table from each lemma to its role in aspect scoring."""
    tables = read_tables(
        spark, data_dir, "lex_senses", "lex_synsets", "lex_hypernyms", "lex_tags"
    )
    return publish.write_lemma_roles(*tables, scratch_path(spark, "lemma-roles"))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews and tokens covered by the lexicon for each business."""
    tables = read_tables(spark, data_dir, "reviews", "stop_words")
    return aspect_reports.lexicon_coverage(*tables, load_lexicon(spark, data_dir))


def classify_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence of aspect terms and opinion words in each review."""
    return aspects.classify_tokens(*load_reviews_and_lexicon(spark, data_dir))


def aspect_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each aspect mention with the adjective that describes it."""
    return aspects.aspect_pairs(*load_reviews_and_lexicon(spark, data_dir))


def review_aspect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four star-weighted aspect scores for each review."""
    return aspects.review_aspect_scores(*load_reviews_and_lexicon(spark, data_dir))


def aspect_net_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate positive and negative mentions per business and aspect, handling negation."""
    return aspect_reports.net_sentiment(*load_reviews_and_lexicon(spark, data_dir))


def aspect_opinion_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent adjectives per business and aspect."""
    return aspect_reports.opinion_words(*load_reviews_and_lexicon(spark, data_dir))


def aspect_evidence_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's most useful reviews that express an opinion on each aspect."""
    return aspect_reports.evidence_reviews(*load_reviews_and_lexicon(spark, data_dir))


def aspect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stars and aspect scores per business and year."""
    return aspect_reports.yearly_trend(*load_reviews_and_lexicon(spark, data_dir))


def top_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's most frequently mentioned dishes and their sentiment."""
    tables = read_reviews_and_businesses(spark, data_dir)
    return aspect_reports.top_dishes(*tables, load_lexicon(spark, data_dir))


def aspect_local_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank restaurants within their city on each aspect."""
    businesses = read_table(spark, data_dir, "businesses")
    return aspect_reports.rank_within_city(
        load_profiles(spark, data_dir, is_restaurant()), businesses
    )


def approx_aspect_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review score quantiles per state and aspect using a sketch."""
    tables = read_reviews_and_businesses(spark, data_dir)
    return aspect_reports.score_quantiles(*tables, load_lexicon(spark, data_dir))
