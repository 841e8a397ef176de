"""Remove boilerplate lines by mining line templates with a fixed-depth parse tree.

As in log parsing (He et al., ICWS 2017), obvious value tokens are masked to produce a line's
*shape*. The tree routes each shape to a *leaf* by its token count and leading tokens. A *template*
is a shape with its variable fields masked, provided that enough constant tokens remain. A line is
dropped if any of its shape's candidate templates occurs in enough distinct texts. Candidates are:

- the shape itself;
- the shape with a contiguous run of tokens masked, for every run. This finds any template with a
  single field, regardless of the other shapes in its leaf;
- the tokens it shares with the most shapes in its leaf. This finds non-adjacent fields, if their
  values are less frequent than the template's constant tokens;
- the same, computed among shapes with the same rarest recurring token, for more frequent values.

No threshold is relative to leaf size, so a leaf may contain any number of templates of any size.
Unlike an online parser, the result is independent of line order. All steps run in Spark SQL.
Shapes, leaves, tokens and templates are identified by 64-bit hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    exists,
    explode,
    expr,
    first,
    get,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from platewise.llm.storage import materialize, materialize_and_clean_up
from platewise.llm.words import let
from platewise.plans.joins import lookup

WILDCARD = "<*>"
# A token is treated as a value if it contains a digit or looks like an email address or URL.
_VALUE_MARKER_PATTERN = "[0-9@]|://"
_VALUE_TOKEN_PATTERN = rf"(?<!\S)\S*?(?:{_VALUE_MARKER_PATTERN})\S*"


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and frequency thresholds for template mining.

    leading_tokens: the depth of the tree below the token count level.
    similarity: the fraction of a shape's tokens that must be constant for it to be generalised.
    min_documents: the minimum number of distinct texts for a template to count as recurring.
    short_tokens: the maximum length of a line that may have two variable tokens regardless of
        `similarity`, unless all of its leading tokens are values.
    short_documents: the minimum number of distinct texts for such a short template. It is higher
        because unrelated lines can share that few tokens by chance.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 10
    short_tokens: int = 6
    short_documents: int = 100


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove the lines whose template recurs across documents.

    Returns every row of `docs` with the cleaned `text`, the original `n_lines` and `n_dropped`.
    These overwrite columns of the same names; all others pass through. Lines are split on line
    feeds, and retained lines are unchanged. With `keep_first`, a template is retained in the
    document with the smallest id (nulls last, ties broken by text hash). A line that matches
    several recurring templates is assigned the one with the highest document frequency.

    Identical texts, such as duplicate rows, count as one document, so duplicates alone do not
    trigger removal. Blank lines are retained. A null text stays null and has no lines. Ids may be
    null or duplicated. Lines and texts are never truncated, and empty input yields empty output.
    """
    dropped_lines = materialize_and_clean_up(
        docs.sparkSession, lambda: _dropped_line_numbers(docs, tree, keep_first)
    )
    docs = docs.drop("n_lines", "n_dropped")
    keyed_docs = docs.select(_document_key(), struct("*").alias("row"))
    joined = (
        lookup(keyed_docs, _force_shuffle_join(dropped_lines), "document", "left")
        .withColumn("lines", split("row.text", "\n"))
        .withColumn("n_lines", coalesce(array_size("lines"), lit(0)).cast("long"))
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    retained_lines = let(
        col("lines"), lambda lines: transform(retained_indices, lambda i: lines[i])
    )
    text = when(isnull("dropped"), col("row.text")).otherwise(
        array_join(retained_lines, "\n")
    )
    return joined.select(
        col("row").withField("text", text).alias("row"),
        "n_lines",
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")


def recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each `pattern` that `drop_recurring_lines` removes, with its `n_documents`."""
    parsed = _parse_lines(docs, tree)
    recurring = materialize(_find_recurring_templates(parsed, tree))
    template_shapes = lookup(
        recurring,
        _most_frequent_templates(recurring).select("template").distinct(),
        "template",
    )
    shapes = parsed.select("shape", "masked").dropDuplicates(["shape"])
    tokens = posexplode(split("masked", " ")).alias("position", "token")
    pattern_token = when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    return (
        lookup(template_shapes, _force_shuffle_join(shapes), "shape")
        .select("template", "n_documents", tokens)
        .groupBy("template", "n_documents", "position")
        .agg(pattern_token.alias("token"))
        .groupBy("template", "n_documents")
        .agg(array_join(_collect_by_position("token")["token"], " ").alias("pattern"))
        .select("pattern", "n_documents")
        .distinct()
    )


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a materialized table that grows with the corpus.

    Spark would otherwise broadcast it based on its compressed file size, which greatly
    underestimates its size in memory.
    """
    return df.hint("merge")


def _document_key() -> Column:
    key_expr = "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS content)"
    return expr(key_expr).alias("document")


def _parse_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one row per non-blank line with its `masked` text, `shape` hash and `leaf`."""
    normalized = trim(regexp_replace("line", r"\s{2,}|[\t-\r]", " "))
    masked = when(
        col("line").rlike(_VALUE_MARKER_PATTERN),
        regexp_replace(normalized, _VALUE_TOKEN_PATTERN, WILDCARD),
    ).otherwise(normalized)
    n_spaces = octet_length("masked") - octet_length(replace("masked", lit(" ")))
    leaf = xxhash64(n_spaces, substring_index("masked", " ", tree.leading_tokens))
    return materialize(
        docs.select(_document_key(), split("text", "\n").alias("lines"))
        .select("document", posexplode_outer("lines").alias("line_no", "line"))
        .filter(col("line").rlike(r"\S"))
        .select("document", "line_no", masked.alias("masked"))
        .withColumns({"shape": xxhash64("masked"), "leaf": leaf})
    )


def _collect_by_position(*columns: str) -> Column:
    return sort_array(collect_list(struct("position", *columns)))


def _required_constants(n_tokens: Column, tree: TemplateTree) -> Column:
    """Return the number of constant tokens a template needs for a shape of length `n_tokens`."""
    required = greatest(
        ceil(tree.similarity * n_tokens), lit(max(1, tree.leading_tokens))
    )
    return least(required, n_tokens).cast("int")


def _min_constants(tokens: Column, tree: TemplateTree) -> Column:
    """Return the number of constant tokens a template needs if found in `short_documents` texts."""
    n_tokens = size(tokens)
    has_leading_word = exists(
        F.slice(tokens, 1, tree.leading_tokens), lambda token: token != WILDCARD
    )
    short_min = greatest(n_tokens - 2, lit(tree.leading_tokens))
    return least(
        _required_constants(n_tokens, tree),
        when(has_leading_word & (n_tokens <= tree.short_tokens), short_min),
    )


def _aggregate_shapes(parsed: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each `shape` with its line count (`lines`) and minimum constant tokens (`fewest`)."""
    # Leaves with a single shape or too few lines cannot generalise into a recurring template.
    leaves = materialize(
        parsed.groupBy("leaf")
        .agg(expr("min(shape) < max(shape) AS varied"), count("*").alias("lines"))
        .filter(f"varied AND lines >= {tree.min_documents}")
        .select("leaf")
    )
    return materialize(
        lookup(
            parsed.select("leaf", "shape", "masked"),
            _force_shuffle_join(leaves),
            "leaf",
        )
        .groupBy("shape")
        .agg(
            *(first(name).alias(name) for name in ("leaf", "masked")),
            expr("count(*) lines"),
        )
        .withColumn("fewest", _min_constants(split("masked", " "), tree))
    )


def _explode_tokens(shapes: DataFrame) -> DataFrame:
    """Explode shapes to one row per `position`, hashing each `token` with its position and leaf."""
    return (
        shapes.select("*", posexplode(split("masked", " ")).alias("position", "token"))
        .withColumn("token", xxhash64("leaf", "position", "token"))
        .drop("masked")
    )


def _frequent_keys(df: DataFrame, keys: list[str], tree: TemplateTree) -> DataFrame:
    """Return keys found in multiple shapes and enough lines, with the shape count as `support`."""
    counts = df.groupBy(keys).agg(
        count("*").alias("support"), F.sum("lines").alias("lines")
    )
    return counts.filter(f"support > 1 AND lines >= {tree.min_documents}").drop("lines")


def _profiles(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the `tokens` of each shape with enough frequent tokens to form a recurring template.

    Each token carries its `support` within the leaf and a cumulative `prefix` hash.
    """
    frequent_tokens = materialize(
        _frequent_keys(
            _explode_tokens(shapes), ["leaf", "fewest", "position", "token"], tree
        )
    )
    leaves = materialize(
        frequent_tokens.groupBy("leaf", "fewest")
        .agg(size(collect_set("position")).alias("positions"))
        .filter("positions >= fewest")
        .select("leaf")
    )
    tokens = _explode_tokens(lookup(shapes, _force_shuffle_join(leaves), "leaf"))
    prefix_window = Window.partitionBy("shape").orderBy("position")
    return materialize(
        lookup(
            tokens,
            _force_shuffle_join(frequent_tokens.select("token", "support")),
            "token",
            "left",
        )
        .withColumn("prefix", bit_xor("token").over(prefix_window))
        .groupBy("shape", "lines", "fewest")
        .agg(
            _collect_by_position("token", "support", "prefix").alias("tokens"),
            count("support").alias("n"),
        )
        .filter("n >= fewest")
        .drop("n")
    )


def _split_profiles(profiles: DataFrame, tree: TemplateTree) -> DataFrame:
    """Recompute `support` within groups of shapes that share the same rarest recurring token."""
    rarity_keys = "transform(filter(tokens, t -> t.support > 0), t -> (t.support, t.position, t.token))"
    tokens = profiles.withColumn(
        "branch", expr(f"array_min({rarity_keys}).token")
    ).select(
        "shape", "lines", "fewest", "branch", explode("tokens.token").alias("token")
    )
    frequent_tokens = materialize(_frequent_keys(tokens, ["branch", "token"], tree))
    return (
        lookup(
            tokens, _force_shuffle_join(frequent_tokens), ["branch", "token"], "left"
        )
        .groupBy("shape", "lines", "fewest")
        .agg(collect_list(struct("token", "support")).alias("tokens"))
    )


def _template_by_support(n_constants: Column) -> Column:
    """Return the template hash of the top `n_constants` tokens by support, including ties."""
    min_support = element_at(sort_array("tokens.support", asc=False), n_constants)
    top_tokens = let(
        min_support,
        lambda threshold: F.filter("tokens", lambda token: token.support >= threshold),
    )
    template_hash = aggregate(
        top_tokens, lit(0).cast("long"), lambda acc, t: acc.bitwiseXOR(t.token)
    )
    return when(min_support.isNotNull(), template_hash)


def _masked_run_templates(n_constants: Column, tree: TemplateTree) -> Column:
    """Return the hashes of templates that keep `n_constants` tokens and mask one contiguous run."""

    def prefix_hash(position: Column) -> Column:
        return coalesce(get("tokens", position - 1).prefix, lit(0))

    n_tokens = size("tokens")
    starts = sequence(least(lit(tree.leading_tokens), n_constants), n_constants)
    return transform(
        starts,
        lambda start: prefix_hash(start)
        .bitwiseXOR(prefix_hash(start + n_tokens - n_constants))
        .bitwiseXOR(prefix_hash(n_tokens)),
    )


def _candidate_templates(parsed: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each `template` a `shape` shares with others, and its document threshold (`needed`)."""
    profiles = _profiles(_aggregate_shapes(parsed, tree), tree)
    default_constants = _required_constants(size("tokens"), tree)
    n_constants = col("constants")
    min_documents = when(
        n_constants < default_constants, tree.short_documents
    ).otherwise(tree.min_documents)

    def explode_candidates(df: DataFrame, templates: Column) -> DataFrame:
        df = df.withColumn(
            "constants", explode(array_distinct(array(default_constants, "fewest")))
        )
        template = explode(templates).alias("template")
        return df.select("shape", "lines", min_documents.alias("needed"), template)

    support_templates = array(_template_by_support(n_constants))
    candidates = materialize(
        explode_candidates(
            profiles,
            concat(support_templates, _masked_run_templates(n_constants, tree)),
        )
        .unionByName(
            explode_candidates(_split_profiles(profiles, tree), support_templates)
        )
        .filter("template IS NOT NULL")
        .groupBy("shape", "lines", "template")
        .agg(F.min("needed").alias("needed"))
    )
    frequent_templates = materialize(
        _frequent_keys(candidates, ["template"], tree).drop("support")
    )
    return lookup(
        candidates.drop("lines"), _force_shuffle_join(frequent_templates), "template"
    )


def _find_recurring_templates(parsed: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each recurring `template` per `shape`, with `n_documents` and its `first` document."""
    lines = parsed.select("document", "shape")
    document_aggs = expr("count(DISTINCT document.content) n_documents"), expr(
        "min(document) first"
    )
    is_recurring = col("n_documents") >= tree.min_documents
    candidates = materialize_and_clean_up(
        parsed.sparkSession, lambda: _candidate_templates(parsed, tree)
    )
    matched_lines = lookup(lines, _force_shuffle_join(candidates), "shape")
    counts = matched_lines.groupBy("template").agg(
        *document_aggs, F.min("needed").alias("needed")
    )
    templates = materialize(
        counts.filter(is_recurring).filter("n_documents >= needed").drop("needed")
    )
    recurring_shapes = lines.groupBy("shape").agg(*document_aggs).filter(is_recurring)
    return lookup(
        candidates.drop("needed"), _force_shuffle_join(templates), "template"
    ).unionByName(recurring_shapes.withColumn("template", col("shape")))


def _most_frequent_templates(recurring: DataFrame) -> DataFrame:
    """Return the top `template` by document frequency per `shape`, with its `first` document."""
    best = F.max(struct("n_documents", "template", "first")).alias("best")
    return (
        recurring.groupBy("shape")
        .agg(best)
        .select("shape", "best.template", "best.first")
    )


def _dropped_line_numbers(
    docs: DataFrame, tree: TemplateTree, keep_first: bool
) -> DataFrame:
    """Return the `dropped` line numbers for each `document` that has lines to remove."""
    parsed = _parse_lines(docs, tree)
    recurring = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _most_frequent_templates(_find_recurring_templates(parsed, tree)),
    )
    dropped = lookup(parsed.select("document", "line_no", "shape"), recurring, "shape")
    if keep_first:
        dropped = dropped.filter("document != first")
    return dropped.groupBy("document").agg(collect_set("line_no").alias("dropped"))
