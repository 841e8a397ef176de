"""Infer missing labels from review text: restaurant labels for businesses and aspects for words.

Both classifiers use multinomial naive Bayes. The model is a table of counts, so an example's own
counts can be subtracted at scoring time. This gives leave-one-out predictions, with no label
leakage, at the cost of a single fit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    element_at,
    explode,
    expr,
    lit,
    posexplode_outer,
)

from platewise.functions.fields import RESTAURANT_TERM
from platewise.functions.text import tokenize_letters
from platewise.operators.lexicon import MENTION
from platewise.operators.tokens import (
    aggregate_by_business,
    review_texts,
    explode_tokens,
)
from platewise.plans.joins import lookup_stored, lookup_words
from platewise.plans.scratch import materialize, materialize_with
from platewise.sources.schemas import ASPECTS

SMOOTHING = 0.5
CONTEXT_OFFSETS = (-2, -1, 1, 2)


def leave_one_out_bayes(
    features: DataFrame, keys: Sequence[str], classes: int
) -> DataFrame:
    """Return leave-one-out class probabilities (`chances`) for each example identified by `keys`.

    `features` has one row per example and `feature`, with an integer `weight` and the example's
    zero-based `class_no`, which is null for unlabelled examples.
    """
    features = materialize(features)
    class_ids = range(classes)
    model = (
        features.filter("class_no IS NOT NULL")
        .groupBy("feature")
        .agg(
            *(
                expr(f"sum(if(class_no = {c}, weight, 0)) AS count_{c}")
                for c in class_ids
            )
        )
    )
    model, stats = materialize_with(
        model, **{f"total_{c}": F.sum(f"count_{c}") for c in class_ids}
    )
    vocab_size = features.select("feature").distinct().count()

    loo_counts = {
        c: f"coalesce(count_{c}, 0) - if(class_no = {c}, weight, 0)" for c in class_ids
    }
    # Ignore features that appear in no other labelled example.
    evidence = f"if({' + '.join(loo_counts.values())} > 0, weight, 0)"
    frequency = expr(" + ".join(f"count_{c}" for c in class_ids))
    sums = (
        lookup_words(features, model, "feature", frequency)
        .groupBy(*keys, "class_no")
        .agg(
            expr("sum(weight) AS size"),
            expr(f"sum({evidence}) AS evidence"),
            *(
                expr(f"sum({evidence} * ln({loo_counts[c]} + {SMOOTHING})) AS fit_{c}")
                for c in class_ids
            ),
        )
    )

    def log_likelihood_sql(c: int) -> str:
        total = f"{stats[f'total_{c}'] or 0} - if(class_no = {c}, size, 0)"
        # Words are far from independent, so temper the log-likelihood by sqrt(evidence + 1).
        return f"(fit_{c} - evidence * ln({total} + {SMOOTHING * vocab_size})) / sqrt(evidence + 1)"

    return (
        sums.withColumn(
            "logs", expr(f"array({', '.join(map(log_likelihood_sql, class_ids))})")
        )
        .withColumn("odds", expr("transform(logs, log -> exp(log - array_max(logs)))"))
        .withColumn("total", expr("aggregate(odds, 0D, (a, b) -> a + b)"))
        .selectExpr(*keys, "transform(odds, odd -> odd / total) AS chances")
    )


def restaurant_from_text(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the `probability` that each business is a restaurant and its category-based `label`."""
    label = f"if(categories != '', contains(lower(categories), '{RESTAURANT_TERM.lower()}'), NULL)"
    labels = businesses.selectExpr(
        "business_id", f"{label} AS label", "int(label) AS class_no"
    )
    texts = reviews.filter(col("text").rlike("[A-Za-z]"))

    def compute_word_weights(texts: DataFrame) -> DataFrame:
        return (
            texts.dropDuplicates(["business_id", "review_id"])
            .withColumn("feature", explode(tokenize_letters("text")))
            .groupBy(*labels.columns, "feature")
            .agg(expr("ceil(sqrt(count(*))) AS weight"))
        )

    features = aggregate_by_business(
        texts.select("review_id", "business_id", "text"), compute_word_weights, labels
    )
    predictions = leave_one_out_bayes(features, ["business_id", "label"], classes=2)
    return predictions.selectExpr("business_id", "label", "chances[1] AS probability")


def unknown_word_aspects(
    reviews: DataFrame,
    stop_words: DataFrame,
    lexicon: DataFrame,
    min_occurrences: int = 20,
) -> DataFrame:
    """Predict the most likely aspect of each frequent unknown word from its context words.

    Known mentions are the training examples. They are also scored, so accuracy can be measured.
    """
    texts = review_texts(reviews)
    tokens = materialize(
        explode_tokens(texts, stop_words)
        .groupBy("word")
        .agg(count("*").alias("occurrences"))
        .filter(col("occurrences") >= min_occurrences)
        .join(lexicon, "word", "left")
        .filter(col("role").isNull() | (col("role") == MENTION))
        .select("word", "occurrences", "aspect")
    )
    # Text boundaries count as context, so even a word that always appears alone has features.
    context_sql = ", ".join(
        f"concat_ws(':', '{n}', get(words, place + {n}))" for n in CONTEXT_OFFSETS
    )
    word_positions = texts.select(tokenize_letters("text").alias("words")).select(
        "words", posexplode_outer("words").alias("place", "word")
    )
    aspect_names = lit(list(ASPECTS))
    features = (
        lookup_stored(
            word_positions.selectExpr("word", f"array({context_sql}) AS context"),
            tokens,
            "word",
        )
        .withColumn("feature", explode("context"))
        .groupBy(*tokens.columns, "feature")
        .agg(expr("ceil(sqrt(count(*))) AS weight"))
        .withColumn("class_no", array_position(aspect_names, col("aspect")) - 1)
    )
    best_position = expr("int(array_position(chances, array_max(chances)))")
    return leave_one_out_bayes(features, tokens.columns, len(ASPECTS)).select(
        col("word").alias("token"),
        "occurrences",
        col("aspect").alias("known_aspect"),
        element_at(aspect_names, best_position).alias("predicted_aspect"),
        array_max("chances").alias("confidence"),
    )
