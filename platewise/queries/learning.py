"""Machine learning queries. Predictive models are saved and then reloaded for inference."""

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from platewise.functions.fields import is_restaurant
from platewise.operators.biases import valid_ratings
from platewise.operators.evaluation import split_by_day
from platewise.operators.learning import (
    factors,
    segments,
    star_models,
    text_classes,
    topics,
)
from platewise.plans.scratch import scratch_path
from platewise.queries.inputs import (
    HOLDOUT_START_DATE,
    load_lexicon,
    load_profiles,
    read_reviews_and_businesses,
    load_reviews_and_lexicon,
)
from platewise.sources.tables import read_table, read_tables


def _train_holdout_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return split_by_day(read_table(spark, data_dir, "reviews"), HOLDOUT_START_DATE)


def learned_star_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict star ratings for holdout reviews from their user and business."""
    train, holdout = map(valid_ratings, _train_holdout_split(spark, data_dir))
    model_dir = scratch_path(spark, "star-model")
    factors.fit_stars(train).save(model_dir)
    return factors.predict_stars(factors.FactorModel.load(spark, model_dir), holdout)


def learned_recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend home-city businesses using a factor model fitted on training-set visits."""
    train, _ = _train_holdout_split(spark, data_dir)
    model_dir = scratch_path(spark, "visit-model")
    factors.fit_visits(train).save(model_dir)
    businesses = read_table(spark, data_dir, "businesses")
    return factors.recommend(
        factors.FactorModel.load(spark, model_dir), train, businesses
    )


def stars_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict star ratings for holdout reviews from their text."""
    train, holdout = map(star_models.rated_texts, _train_holdout_split(spark, data_dir))
    model_dir = scratch_path(spark, "text-model")
    star_models.fit_text_model(train).save(model_dir)
    return star_models.predict_from_text(LinearRegressionModel.load(model_dir), holdout)


def aspect_star_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress star ratings on aspect scores to estimate each aspect's weight."""
    return star_models.aspect_star_regression(
        *load_reviews_and_lexicon(spark, data_dir)
    )


def restaurant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants into five segments by their aspect scores."""
    businesses = read_table(spark, data_dir, "businesses")
    return segments.restaurant_segments(
        load_profiles(spark, data_dir, is_restaurant()), businesses
    )


def restaurant_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each business is a restaurant from its reviews alone."""
    return text_classes.restaurant_from_text(
        *read_reviews_and_businesses(spark, data_dir)
    )


def unknown_word_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an aspect for each frequent word missing from the lexicon."""
    tables = read_tables(spark, data_dir, "reviews", "stop_words")
    return text_classes.unknown_word_aspects(*tables, load_lexicon(spark, data_dir))


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model review topics, returning each topic's terms and each restaurant's topic mixture."""
    tables = read_tables(spark, data_dir, "reviews", "businesses", "stop_words")
    return topics.review_topics(*tables)
