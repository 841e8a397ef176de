"""Compile the word tables into a single lookup table from token to lemma and role.

The lookup is built from the dictionary alone, by applying its inflection rules in reverse. Its size
is therefore independent of the reviews, and building it does not require scanning them.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    instr,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from platewise.operators.tokens import review_texts, explode_tokens
from platewise.plans.concurrency import run_concurrently
from platewise.plans.joins import lookup
from platewise.plans.ranking import top_n
from platewise.plans.scratch import materialize, materialize_with
from platewise.sources.tables import WordTables

MENTION = "mention"
ADJECTIVE = "adjective"
FILLER = "filler"
OTHER = "other"

# Parts of speech in priority order: noun, verb, adjective, adverb.
WORD_CLASSES = "nvar"
NOUN_TAG = "NN"
ADJECTIVE_TAGS = ("JJ", "JJS")

# Self-joins per pass when extending ancestor paths. A pass multiplies their length by this plus 1.
_HOPS_PER_PASS = 4


class AspectRule(NamedTuple):
    aspect: str
    lemmas: tuple[str, ...]
    ancestors: tuple[str, ...]


# Rules that map nouns to aspects, by lemma or by hypernym. The first match wins.
ASPECT_RULES = (
    AspectRule(
        "food", ("food", "drink"), ("food", "animal", "fruit", "alcohol", "beverage")
    ),
    AspectRule(
        "environment", ("environment",), ("location", "situation", "condition", "area")
    ),
    AspectRule("service", ("staff",), ("supervisor", "work", "worker", "consumer")),
    AspectRule("price", ("price",), ("value",)),
)


def _class_order() -> Column:
    return instr(lit(WORD_CLASSES), col("pos"))


def word_forms(senses: DataFrame, forms: DataFrame) -> DataFrame:
    """Return every `token` that can be lemmatized, with its `lemma` and part of speech (`pos`).

    Within a part of speech, an exact match is tried first, then the token's listed exceptions or,
    if it has none, the suffix rules. Rules are tried in id order and are never chained.
    """
    lemmas = senses.select("lemma", "pos")
    exceptions = forms.filter("kind = 'exception'").selectExpr(
        "form AS token", "replacement AS lemma", "pos", "rule_id"
    )
    splits = lemmas.selectExpr(
        "*", "explode(sequence(0, length(lemma))) AS stem_length"
    )
    inflected = (
        splits.withColumn("replacement", expr("substr(lemma, stem_length + 1)"))
        .join(forms.filter("kind = 'suffix'"), ["pos", "replacement"])
        .selectExpr(
            "left(lemma, stem_length) || form AS token", "lemma", "pos", "rule_id"
        )
        .join(exceptions, ["token", "pos"], "left_anti")
    )
    candidates = (
        lemmas.selectExpr("lemma AS token", "lemma", "pos", "bigint(NULL) AS rule_id")
        .unionByName(lemmas.join(exceptions, ["lemma", "pos"]))
        .unionByName(inflected)
    )
    best_matches = top_n(
        candidates, ["token"], [_class_order(), asc_nulls_first("rule_id")], 1
    )
    return best_matches.select("token", "lemma", "pos")


def token_lemmas(
    reviews: DataFrame, stop_words: DataFrame, senses: DataFrame, forms: DataFrame
) -> DataFrame:
    """Return the review vocabulary with each token's lemma (null if unknown) and count."""
    tokens = explode_tokens(review_texts(reviews), stop_words)
    vocabulary = tokens.groupBy(col("word").alias("token")).agg(
        count("*").alias("occurrences")
    )
    lemmatized = vocabulary.join(word_forms(senses, forms), "token", "left")
    return lemmatized.select("token", "lemma", "pos", "occurrences")


def _ancestor_paths(hypernyms: DataFrame) -> DataFrame:
    """Return the `path` of ids starting at each non-root synset, following the last parent.

    Each path is extended with the path of its last node (pointer jumping), so the number of passes
    is logarithmic in the depth. Cycles terminate because duplicate ids are dropped.
    """
    paths = hypernyms.groupBy("synset_id").agg(
        expr("array_distinct(array(synset_id, max_by(parent_id, ord))) AS path")
    )
    max_depth = 1
    while True:
        extensions = paths.selectExpr("synset_id AS end_id", "path AS onward")
        for _ in range(_HOPS_PER_PASS):
            paths = paths.join(
                extensions, expr("element_at(path, -1) = end_id"), "left"
            ).selectExpr(
                "synset_id", "array_union(path, coalesce(onward, array())) AS path"
            )
        max_depth *= _HOPS_PER_PASS + 1
        paths, stats = materialize_with(
            paths, unfinished=count_if(size("path") > max_depth)
        )
        if not stats["unfinished"]:
            return paths


def hypernym_chain(synsets: DataFrame, hypernyms: DataFrame) -> DataFrame:
    """Return each synset's hypernyms, following the last parent until a root or cycle is hit."""
    head_lemmas = synsets.selectExpr(
        "synset_id AS ancestor_id", "head_lemma AS ancestor_lemma"
    )
    ancestors = (
        _ancestor_paths(hypernyms)
        .join(synsets, "synset_id", "left_semi")
        .select("synset_id", posexplode("path").alias("depth", "ancestor_id"))
        .filter("depth > 0")
    )
    named_ancestors = lookup(ancestors, head_lemmas, "ancestor_id", "left")
    return named_ancestors.select("synset_id", "depth", "ancestor_id", "ancestor_lemma")


def primary_senses(senses: DataFrame) -> DataFrame:
    """Return each lemma's first sense (`pos`, `synset_id`) and first adjective sense, if any."""
    primary = F.min(struct(_class_order(), "sense_rank", "pos", "synset_id"))
    adjective = expr("min_by(synset_id, sense_rank) FILTER (WHERE pos = 'a')")
    per_lemma = senses.groupBy("lemma").agg(
        primary.alias("first"), adjective.alias("adjective_id")
    )
    return per_lemma.select("lemma", "first.pos", "first.synset_id", "adjective_id")


def lemma_roles(
    senses: DataFrame,
    synsets: DataFrame,
    hypernyms: DataFrame,
    tags: DataFrame,
    rules: Sequence[AspectRule] = ASPECT_RULES,
) -> DataFrame:
    """Assign each lemma its `role` in aspect scoring.

    A `mention` names an `aspect`. An `adjective` has a `pos_score` and a `neg_score`. A `filler`
    is tagged as an adjective but has no adjective sense, so it only occupies a token position. All
    remaining lemmas are `other`.
    """
    ancestors = (
        hypernym_chain(synsets, hypernyms)
        .filter(
            col("ancestor_lemma").isin(
                [name for rule in rules for name in rule.ancestors]
            )
        )
        .groupBy("synset_id")
        .agg(collect_set("ancestor_lemma").alias("ancestors"))
    )
    scores = synsets.selectExpr("synset_id AS adjective_id", "pos_score", "neg_score")

    def matches(rule: AspectRule) -> Column:
        rule_ancestors = lit(list(rule.ancestors)).cast("array<string>")
        return col("lemma").isin(*rule.lemmas) | arrays_overlap(
            "ancestors", rule_ancestors
        )

    is_noun = (col("pos") == "n") & col("tag").eqNullSafe(NOUN_TAG)
    is_adjective = (col("pos") == "a") | col("tag").isin(*ADJECTIVE_TAGS)
    aspect = when(
        is_noun, coalesce(*(when(matches(rule), rule.aspect) for rule in rules))
    )
    role = (
        when(col("aspect").isNotNull(), MENTION)
        .when(is_adjective & col("adjective_id").isNotNull(), ADJECTIVE)
        .when(is_adjective, FILLER)
        .otherwise(OTHER)
    )
    return (
        primary_senses(senses)
        .join(tags, "lemma", "left")
        .join(scores, "adjective_id", "left")
        .join(ancestors, "synset_id", "left")
        .withColumn("aspect", aspect)
        .withColumn("role", role)
        .selectExpr(
            "lemma",
            "role",
            "aspect",
            f"if(role = '{ADJECTIVE}', coalesce(pos_score, 0), NULL) AS pos_score",
            f"if(role = '{ADJECTIVE}', coalesce(neg_score, 0), NULL) AS neg_score",
        )
    )


def known_tokens(
    senses: DataFrame, forms: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return the `word` and `lemma` of every token that has a lemma, excluding stop words."""
    tokens = word_forms(senses, forms).selectExpr("token AS word", "lemma")
    return tokens.join(stop_words, "word", "left_anti")


def compile_lexicon(
    tables: WordTables, rules: Sequence[AspectRule] = ASPECT_RULES
) -> DataFrame:
    """Join `known_tokens` with `lemma_roles` and materialize the result."""
    roles, tokens = run_concurrently(
        tables.senses.sparkSession,
        lambda: lemma_roles(
            tables.senses, tables.synsets, tables.hypernyms, tables.tags, rules
        ),
        lambda: materialize(
            known_tokens(tables.senses, tables.forms, tables.stop_words)
        ),
    )
    return materialize(tokens.join(roles, "lemma"))
