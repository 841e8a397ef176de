import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from platewise.llm import jaccard_join, queries, settings
from platewise.llm.arrays import mix64, lengths_to_offsets
from platewise.llm.blocks import Blocks
from platewise.llm.jaccard_join import drop_near_duplicates, similarity_classes
from platewise.llm.jaccard_tile import SortedSets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower_words,
    random_words,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def brute_force_clusters(texts: list, n: int = 5, percent: int = 80) -> list[tuple]:
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in map(lower_words, texts)
    ]
    component_ids, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            if (overlap := len(a & b)) and 100 * overlap >= percent * (
                len(a) + len(b) - overlap
            ):
                degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
                low, high = sorted([component_ids[i], component_ids[j]])
                component_ids = [
                    low if label == high else label for label in component_ids
                ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), component_ids, degrees)
    )


def make_near_duplicate_texts(seed: int) -> list:
    """Generate a corpus of near duplicates.

    Includes edited, truncated and exact copies, a chain of overlapping texts, and texts that share
    only a long header.
    """
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS)
    for num_words, num_variants in [(6, 4), (30, 12), (60, 40), (200, 15)]:
        original = random_words(rng, num_words)
        for _ in range(num_variants):
            variant = original[
                : num_words - rng.choice([0, 0, 1, num_words // 6, num_words // 4])
            ]
            for _ in range(rng.choice([0, 0, 1, 1, 2, 5])):
                variant[rng.randrange(len(variant))] = rng.choice(["x", "X", "y"])
            texts.append(" ".join(variant))
    chain_words = random_words(rng, 300)
    header = random_words(rng, 80)
    texts += [" ".join(chain_words[start : start + 70]) for start in range(0, 230, 7)]
    texts += [
        " ".join(header + random_words(rng, rng.randint(5, 16))) for _ in range(25)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("n, percent", [(5, 80), (2, 55)])
def test_clusters_and_link_counts_match_brute_force(any_spark, n, percent):
    texts = make_near_duplicate_texts(n)
    docs = with_clashing_columns(make_documents(any_spark, texts))
    assert collect_sorted_rows(
        similarity_classes(docs, n, percent)
    ) == brute_force_clusters(texts, n, percent)


def test_sample_clusters_match_brute_force(spark, sample_dir, sample_texts):
    assert collect_sorted_rows(
        queries.near_duplicate_classes(spark, sample_dir)
    ) == brute_force_clusters(sample_texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(0)
    long_words = random_words(rng, 100_004)
    short_words = random_words(rng, 104)
    texts = [
        " ".join(words)
        for words in (long_words, long_words[:80_004], short_words, short_words[:83])
    ]
    assert collect_sorted_rows(similarity_classes(make_documents(spark, texts))) == [
        (0, 100_000, 0, 1),
        (1, 80_000, 0, 1),
        (2, 100, 2, 0),
        (3, 79, 3, 0),
    ]


def test_handles_null_ids_and_duplicate_rows(spark):
    rows = [
        (None, "a b"),
        (4, "A  b"),
        (4, "A  b"),
        (None, "c"),
        (None, "c"),
        (7, ""),
        (7, ""),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    assert collect_sorted_rows(similarity_classes(docs)) == [
        *[(None, 1, None, 1)] * 2,
        (None, 1, 4, 2),
        *[(4, 1, 4, 2)] * 2,
        *[(7, 0, 7, 0)] * 2,
    ]
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped, "doc_id", "text", "block") == [
        (None, "c", "block"),
        (4, "A  b", "block"),
        *[(7, "", "block")] * 2,
    ]


def test_handles_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert (
        similarity_classes(empty_df).count()
        == drop_near_duplicates(empty_df).count()
        == 0
    )


def test_large_near_duplicate_group_is_split_into_small_tiles(tight_spark):
    original = random_words(random.Random(0), 60)
    # Each suffix occurs twice; otherwise all the texts would collapse into a single node.
    docs = make_documents(
        tight_spark, [" ".join([*original, str(i)]) for i in range(100)] * 2
    )
    nodes = jaccard_join._build_nodes(jaccard_join._profiles(Blocks.of(docs), 5, 80))
    grouped, postings = jaccard_join._group_by_prefix(nodes, 80)
    cell_pairs = jaccard_join._all_cell_pairs(
        jaccard_join._candidate_group_pairs(grouped, postings)
    )
    tiles = jaccard_join._tiles(nodes, grouped, cell_pairs)
    tile_sizes = collect_sorted_rows(
        tiles.selectExpr("size(left)", "array_size(right)")
    )
    assert max(left for left, _ in tile_sizes) < 20
    pair_counts = (
        left * right if right else left * (left - 1) // 2 for left, right in tile_sizes
    )
    assert sum(pair_counts) == 100 * 99 // 2


def test_near_duplicate_tiles_store_shared_shingles_once(spark):
    session = spark.newSession()
    session.conf.set(settings.CELL_SHINGLES.key, 20_000)
    original = random_words(random.Random(0), 500)
    texts = [" ".join(original[:i] + original[i + 1 :]) for i in range(10, 490, 4)]
    nodes = jaccard_join._build_nodes(
        jaccard_join._profiles(Blocks.of(make_documents(session, texts)), 5, 80)
    )
    grouped, postings = jaccard_join._group_by_prefix(nodes, 80)
    cell_pairs = jaccard_join._all_cell_pairs(
        jaccard_join._candidate_group_pairs(grouped, postings)
    )
    tiles = jaccard_join._tiles(nodes, grouped, cell_pairs)
    shingle_counts = collect_sorted_rows(
        tiles.selectExpr("inline(left)").selectExpr("length(shingles) div 8")
    )
    assert max(shingle_counts) <= (20,)
    link_counts = jaccard_join._link_tiles(tiles, 80).groupBy("node").sum("links")
    assert collect_sorted_rows(link_counts, "sum(links)") == [(119,)] * 120


def test_documents_from_one_template_share_a_node_even_if_unlinked(spark):
    rng = random.Random(0)
    linked, unlinked, bridged = (random_words(rng, 84) for _ in range(3))
    templates = [(linked, 10), (unlinked, 11), (bridged, 11)]
    texts = [
        " ".join(template + random_words(rng, suffix_len))
        for template, suffix_len in templates
        for _ in range(30)
    ]
    texts.append(" ".join(bridged))
    docs = make_documents(spark, texts)
    nodes = jaccard_join._build_nodes(jaccard_join._profiles(Blocks.of(docs), 5, 80))
    assert collect_sorted_rows(nodes, "copies") == [(1,), (30,), (30,), (30,)]
    actual = collect_sorted_rows(similarity_classes(docs))
    assert actual == brute_force_clusters(texts)
    assert [actual[i][2:] for i in (29, 59, 89, 90)] == [
        (0, 29),
        (59, 0),
        (60, 1),
        (60, 30),
    ]


def test_large_cluster_is_deduplicated_without_comparing_all_pairs(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set(settings.CELL_SHINGLES.key, 1_000)
    rng = random.Random(0)
    original = random_words(rng, 150)
    suffixes = random_words(rng, 400)
    texts = [" ".join([*original, suffix]) for suffix in suffixes * 2]
    # The first extra text matches a single variant in the cluster; the second matches none.
    texts += [" ".join([*original, suffixes[7], *random_words(rng, 36)])]
    texts += [
        " ".join([*original, suffixes[9], *random_words(rng, 37)]),
        *EDGE_CASE_TEXTS,
    ]
    tile_counts, build_tiles = [], jaccard_join._tiles
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda *args: tile_counts.append(args[2].count()) or build_tiles(*args),
    )

    retained_ids = collect_sorted_rows(
        drop_near_duplicates(make_documents(session, texts)), "doc_id"
    )
    assert retained_ids == sorted(
        {(component_id,) for _, _, component_id, _ in brute_force_clusters(texts)}
    )
    assert (800,) not in retained_ids and (801,) in retained_ids
    # Comparing all pairs of the cluster's 80 cells would produce 3,240 tiles.
    assert len(tile_counts) == 2 and sum(tile_counts) < 300


@given(st.lists(st.sets(st.integers(0, 150), min_size=1), min_size=2, max_size=6))
def test_signature_hamming_distance_never_exceeds_symmetric_difference(sets):
    hashed = [np.sort(mix64(np.array(list(elements), np.uint64))) for elements in sets]
    packed = SortedSets(
        np.concatenate(hashed), lengths_to_offsets([len(elements) for elements in sets])
    )
    exact_diffs = packed.deviations().differences(0, np.arange(len(sets)))
    assert exact_diffs.tolist() == [len(sets[0] ^ other) for other in sets]
    signatures = packed.signatures()
    assert (
        np.bitwise_count(signatures ^ signatures[0]).sum(axis=1) <= exact_diffs
    ).all()
