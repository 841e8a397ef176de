import math
import random
import re
from collections import Counter, defaultdict

import pytest

from platewise.llm import queries
from platewise.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    recurring_templates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_clashing_columns,
    words,
)
from tests.support import collect_sorted_rows

TREE = TemplateTree(min_documents=3)
NAMES = ["Ann", "Bob", "Cy", "Dee"]


def reference_remove_templates(texts: list[str], tree: TemplateTree) -> list[str]:
    def mask_values(line: str) -> tuple:
        return tuple(
            "<*>" if re.search("[0-9@]|://", token) else token for token in words(line)
        )

    def min_constants(pattern: tuple) -> int:
        return min(
            len(pattern),
            max(tree.leading_tokens, math.ceil(tree.similarity * len(pattern))),
        )

    def relaxed_min_constants(pattern: tuple) -> int:
        if len(pattern) > tree.short_tokens or set(pattern[: tree.leading_tokens]) == {
            "<*>"
        }:
            return min_constants(pattern)
        return min(min_constants(pattern), max(tree.leading_tokens, len(pattern) - 2))

    def compute_support(groups: dict) -> dict:
        frequencies = defaultdict(list)
        for pattern, n in pattern_counts.items():
            for field in enumerate(pattern):
                frequencies[groups[pattern], field].append(n)
        counts = {
            k: len(n)
            for k, n in frequencies.items()
            if n[1:] and sum(n) >= tree.min_documents
        }
        return {
            p: [counts.get((groups[p], f), 0) for f in enumerate(p)]
            for p in pattern_counts
        }

    def generate_templates(pattern: tuple, n_constants: int) -> set:
        n_wildcards = len(pattern) - n_constants
        starts = range(tree.leading_tokens, n_constants + 1)
        templates = {
            pattern[:i] + (None,) * n_wildcards + pattern[i + n_wildcards :]
            for i in starts
        }
        for support in (leaf_support[pattern], branch_support[pattern]):
            threshold = sorted(support)[n_wildcards]
            templates.add(
                tuple(
                    token if n >= threshold else None
                    for token, n in zip(pattern, support)
                )
            )
        return templates | {pattern}

    lines = [
        (text, line, mask_values(line)) for text in texts for line in text.split("\n")
    ]
    lines = [entry for entry in lines if entry[2]]
    pattern_counts = Counter(p for _, _, p in lines)
    leaf_keys = {p: (len(p), p[: tree.leading_tokens]) for p in pattern_counts}
    leaf_support = compute_support(leaf_keys)
    supported_fields = {
        p: [(n, i, p[i]) for i, n in enumerate(leaf_support[p]) if n]
        for p in pattern_counts
    }
    branch_support = compute_support(
        {
            p: (
                (leaf_keys[p], min(supported_fields[p]))
                if len(supported_fields[p]) >= relaxed_min_constants(p)
                else p
            )
            for p in pattern_counts
        }
    )
    strict_templates = {
        p: generate_templates(p, min_constants(p)) for p in pattern_counts
    }
    relaxed_templates = {
        p: generate_templates(p, relaxed_min_constants(p)) for p in pattern_counts
    }
    texts_by_template = defaultdict(set)
    for text, _, pattern in lines:
        for template in strict_templates[pattern] | relaxed_templates[pattern]:
            texts_by_template[template].add(text)
    dropped = {
        line
        for _, line, pattern in lines
        if any(
            len(texts_by_template[template]) >= tree.min_documents
            for template in strict_templates[pattern]
        )
        or any(
            len(texts_by_template[template]) >= tree.short_documents
            for template in relaxed_templates[pattern]
        )
    }
    return [
        "\n".join(line for line in text.split("\n") if line not in dropped)
        for text in texts
    ]


def make_pages() -> list[str]:
    # Names and email addresses are synthetic test data.
    return [
        f"Posted by {name} in the general forum\n\n"
        f"The day {' '.join(random_words(random.Random(number), 5))} \r\n"
        f"Page {number} of 9,\tmail  {name}@example.org\n"
        "All rights reserved."
        for number, name in enumerate(NAMES)
    ]


def test_templates_mask_values_and_variable_fields(any_spark):
    assert collect_sorted_rows(
        recurring_templates(make_documents(any_spark, make_pages()), TREE)
    ) == [
        ("All rights reserved.", 4),
        ("Page <*> of <*> mail <*>", 4),
        ("Posted by <*> in the general forum", 4),
    ]


def test_drops_only_recurring_lines_and_preserves_other_columns(any_spark):
    docs = with_clashing_columns(
        make_documents(any_spark, make_pages() + EDGE_CASE_TEXTS)
    )
    rows = drop_recurring_lines(docs, TREE).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        "\n" + p.split("\n")[2] for p in make_pages()
    ] + EDGE_CASE_TEXTS
    assert [(row.n_lines, row.n_dropped) for row in rows[3:6]] == [
        (5, 3),
        (0, 0),
        (1, 0),
    ]
    assert {(row.row, row.dropped, row["a.b c"]) for row in rows} == {
        ("row", "dropped", "a.b c")
    }


def test_keep_first_preserves_lines_in_first_document(spark):
    docs = make_documents(spark, list(zip([None, 9, 4, 9], make_pages())))
    result = drop_recurring_lines(docs, TREE, keep_first=True)
    assert collect_sorted_rows(result, "doc_id", "n_dropped") == [
        (None, 3),
        (4, 0),
        (9, 3),
        (9, 3),
    ]


def test_document_frequency_ignores_duplicate_texts_and_repeated_lines(spark):
    rows = [
        (1, "same line"),
        (1, "same line"),
        (2, "same line"),
        (3, "same line\n" * 9),
    ]
    assert (
        collect_sorted_rows(
            drop_recurring_lines(make_documents(spark, rows), TREE), "doc_id", "text"
        )
        == rows
    )


def test_long_lines_and_texts_are_not_truncated(spark):
    rng = random.Random(0)
    long_line = " ".join(random_words(rng, 20_000)) + " " + "x" * 50_000 + " 7"
    unique_texts = [
        "\n".join(name + word for word in random_words(rng, 10_000)) for name in NAMES
    ]
    docs = make_documents(
        spark,
        [f"{text}\n{long_line} {name}" for text, name in zip(unique_texts, NAMES)],
    )
    assert collect_sorted_rows(
        drop_recurring_lines(docs, TREE), "doc_id", "text"
    ) == list(enumerate(unique_texts))


def test_matches_reference_with_many_patterns_per_leaf(tight_spark):
    rng = random.Random(1)
    lines = [
        " ".join(rng.choices("aaaaabbc1", k=rng.randint(0, 7))) for _ in range(400)
    ]
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, 400, 5)]
    result = drop_recurring_lines(make_documents(tight_spark, texts), TREE)
    assert collect_sorted_rows(result, "doc_id", "text") == list(
        enumerate(reference_remove_templates(texts, TREE))
    )


def word(prefix: str, number: int) -> str:
    """Append `number` to `prefix` as letters, since a token with digits would be masked."""
    return prefix + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def make_posts(template_id: int, name_ids: range, ending: str = "") -> list[str]:
    # Names and phrases are synthetic test data.
    phrase = " ".join(
        word(prefix, template_id) for prefix in ("in", "the", "general", "forum")
    )
    return [
        f"Posted by {word('N', n)} {phrase} {ending and word(ending, n)}"
        for n in name_ids
    ]


TEMPLATE_SCENARIOS = {
    "five templates": [
        p for t in range(5) for p in make_posts(t, range(20 * t, 20 * t + 20))
    ],
    "beside a hot template": make_posts(0, range(1_000))
    + make_posts(1, range(1_000, 1_010)),
    "names commoner than words": [
        p for t in range(30) for p in make_posts(t, range(10))
    ],
    "two rare fields": [p for t in range(10) for p in make_posts(t, range(30), "Day")],
    "two common fields": [
        p for t in range(30) for p in make_posts(t, range(10), "Day")
    ],
}


@pytest.mark.parametrize("crowd", TEMPLATE_SCENARIOS)
def test_drops_all_recurring_templates_in_leaf(spark, crowd):
    rare_posts = make_posts(99, range(9)) + make_posts(99, range(9), "Day")
    result = drop_recurring_lines(
        make_documents(spark, TEMPLATE_SCENARIOS[crowd] + rare_posts)
    )
    assert sorted(row.text for row in result.collect() if row.text) == sorted(
        rare_posts
    )


def test_short_lines_allow_variable_fields_when_template_is_frequent(spark):
    def render_lines(pattern: str, count: int) -> list[str]:
        # Names are synthetic test data.
        return [pattern.format(word("F", n), word("L", n)) for n in range(count)]

    patterns = ["Posted by {}", "Last edited by {} {}", "Sent by {} to {} today"]
    recurring = [line for pattern in patterns for line in render_lines(pattern, 100)]
    retained = (
        render_lines("It is {}", 99)
        + render_lines("12 34 {} {}", 100)
        + ["Last edited very long ago"]
    )
    result = drop_recurring_lines(make_documents(spark, recurring + retained))
    assert sorted(row.text for row in result.collect() if row.text) == sorted(retained)


def test_matches_reference_on_sample(spark, sample_dir, sample_texts):
    result = queries.without_boilerplate(spark, sample_dir)
    expected = reference_remove_templates(sample_texts, TemplateTree())
    assert collect_sorted_rows(result, "doc_id", "text") == list(enumerate(expected))


def test_empty_input(spark):
    assert drop_recurring_lines(make_documents(spark, [])).count() == 0
