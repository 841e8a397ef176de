"""Regression models of star ratings based on review text and aspect sentiment."""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from platewise.functions.fields import has_valid_stars
from platewise.functions.text import tokenize_letters
from platewise.operators import aspects
from platewise.operators.learning import MIDDLE_STARS
from platewise.operators.tokens import review_texts
from platewise.plans.scratch import materialize_with
from platewise.sources.schemas import ASPECTS

HASHED_WORDS = 1 << 16
# Feature variances and correlation matrix eigenvalues below these thresholds are treated as zero.
_NO_VARIANCE = 1e-24
_COLLINEAR = 1e-10


def rated_texts(reviews: DataFrame) -> DataFrame:
    """Return deduplicated reviews that have text and a rating of 1 to 5 stars."""
    return review_texts(reviews.filter(has_valid_stars()), "stars")


def _with_features(texts: DataFrame) -> DataFrame:
    """Replace `text` with an L2-normalized vector of hashed tokens. This step needs no fitting."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=HASHED_WORDS, binary=True
    )
    hashed = hashing_tf.transform(texts.withColumn("words", tokenize_letters("text")))
    normalized = Normalizer(inputCol="hashed", outputCol="features").transform(hashed)
    return normalized.drop("text", "words", "hashed")


def fit_text_model(training: DataFrame, penalty: float = 3.0) -> LinearRegressionModel:
    """Fit a ridge regression of `stars` on the hashed tokens of `text`. No vocabulary is needed."""
    examples = _with_features(training.select("text", "stars"))
    examples, stats = materialize_with(examples, size=F.count("*"))
    if not stats["size"]:
        fallback_columns = lit("").alias("text"), lit(MIDDLE_STARS).alias("stars")
        examples = _with_features(
            training.sparkSession.range(1).select(*fallback_columns)
        )
    reg_param = penalty / max(stats["size"], 1)
    ridge = LinearRegression(
        labelCol="stars", regParam=reg_param, standardization=False, maxIter=20
    )
    return ridge.fit(examples)


def predict_from_text(model: LinearRegressionModel, texts: DataFrame) -> DataFrame:
    """Return `review_id`, `stars` and `predicted_stars`, with predictions clipped to [1, 5]."""
    return model.transform(_with_features(texts)).selectExpr(
        "review_id", "stars", "greatest(1D, least(5D, prediction)) AS predicted_stars"
    )


def aspect_star_regression(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Regress stars on aspect positivity and return the least-squares intercept and coefficients.

    The fit is derived from means and covariances computed in a single aggregation. All coefficients
    are null if the solution is not unique, which an iterative solver would not detect.
    """
    columns = [*ASPECTS, "stars"]
    means = ", ".join(f"avg({name})" for name in columns)
    covariances = ", ".join(f"covar_pop({x}, {y})" for x in ASPECTS for y in columns)
    inputs = aspects.review_positivity(
        reviews.filter(has_valid_stars()), lexicon, "stars"
    )
    summary = inputs.selectExpr("count(*)", f"array({means})", f"array({covariances})")
    count, *moments = summary.first()
    terms = ["intercept", *ASPECTS]
    coefficients = (_least_squares(*moments) if count else None) or [None] * len(terms)
    result = pa.table(
        {"term": terms, "coefficient": pa.array(coefficients, pa.float64())}
    )
    review_count = lit(count).cast("long")
    return reviews.sparkSession.createDataFrame(result).withColumn(
        "review_count", review_count
    )


def _least_squares(means: list[float], covariances: list[float]) -> list[float] | None:
    cov_matrix = np.reshape(covariances, (len(ASPECTS), -1))
    cov_xx = cov_matrix[:, :-1]
    cov_xy = cov_matrix[:, -1]
    variances = cov_xx.diagonal()
    if variances.min() < _NO_VARIANCE:
        return None
    correlations = cov_xx / np.sqrt(np.outer(variances, variances))
    if np.linalg.eigvalsh(correlations).min() < _COLLINEAR:
        return None
    weights = np.linalg.solve(cov_xx, cov_xy)
    return [float(means[-1] - weights @ means[:-1]), *weights.tolist()]
