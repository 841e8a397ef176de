"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prefix filtering: shingles are sorted by ascending document frequency. Similar sets must share a
   shingle in a short prefix of that order, so documents with no shared prefix shingle are pruned.
2. A shingle unique to one document adds to its set size but not to any intersection. Equal-sized
   sets that differ only in such shingles, like pages from one template, collapse into one *node*.
3. Nodes are bucketed into *size bands*, wide enough that any match is in the same or an adjacent
   band. Within a band, nodes with the same leader form a *group*.
4. Groups are split into *cells* of bounded size. Two cells form a *tile* if their groups share a
   prefix shingle. Each pair of nodes is in at most one tile, and a large group spans many tiles.
   A cell stores the shingles common to most of its sets once, so near duplicates shuffle cheaply.
5. Each tile computes an upper bound on every overlap from bitmap signatures, then verifies the
   remaining candidates by exact intersection. It emits a spanning forest and link counts instead
   of pairs.

Shingles are identified by a 64-bit hash.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    struct,
    when,
)

from platewise.llm import settings
from platewise.llm.arrays import lengths_to_offsets, row_sums, run_offsets
from platewise.llm.blocks import Blocks
from platewise.llm.counting import unpack_joined_counts, count_repeated_keys
from platewise.llm.jaccard_tile import Cell, link_tile
from platewise.llm.storage import materialize, materialize_and_clean_up, tasks_for
from platewise.llm.words import Words
from platewise.plans.components import connected_components
from platewise.plans.joins import explode_range, lookup, tiled_join

SHINGLE_WORDS = 5
PERCENT = 80

_PROFILE_SCHEMA = (
    "doc_id long, block long, row long, n_shingles long, content long, digest binary, "
    "shingles binary, prefix array<long>"
)
# Minimum weight of a set when sizing cells. Bounds the number of pairs in a tile of tiny sets.
_MIN_WEIGHT = 200


def similarity_classes(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Cluster documents by linking those with a shingle Jaccard similarity of at least `percent`.

    Shingles are `shingle_words` consecutive words with ASCII letters lowercased; a shorter text is
    a single shingle. Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the
    smallest ID in its connected component) and `n_links` (the number of directly linked rows).

    Null or blank text has no shingles and no links. The threshold is inclusive, and duplicate rows
    link to each other. Rows with a null ID are linked as usual, and `component_id` is null if all
    IDs in the component are null. Text is never truncated, other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    profiles = _profiles(
        Blocks.of(docs.select("doc_id", "text")), shingle_words, percent
    )
    rows = profiles.select("doc_id", "n_shingles", "digest")
    return lookup(
        rows, _build_classes(profiles, percent, _all_links), "digest", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Keep one row per `similarity_classes` component, with all of its columns unchanged.

    Keeps the row with the smallest ID (nulls last), and only one row if that ID is duplicated. Link
    counts are not needed, so large clusters of near duplicates skip the all-pairs comparison.
    """
    blocks = Blocks.of(docs)

    def find_duplicate_rows() -> DataFrame:
        profiles = _profiles(blocks, shingle_words, percent)
        candidates = profiles.filter("digest IS NOT NULL").select(
            "digest", "block", "row"
        )
        members = lookup(
            candidates, _build_classes(profiles, percent, _spanning_links), "digest"
        )
        return members.filter("block + row != first.place").select("block", "row")

    def drop_rows(_: int, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        return rows.take(np.delete(np.arange(len(rows)), duplicates["row"].to_numpy()))

    return blocks.revisit(
        materialize_and_clean_up(docs.sparkSession, find_duplicate_rows),
        drop_rows,
        docs.schema,
    )


def _shingle_sets(rows: pa.Table, shingle_words: int) -> tuple[np.ndarray, ...]:
    """Return a block's distinct shingles, each document's sorted indices into them, and offsets."""
    words = Words(rows["text"])
    is_shingle_end = words.places() >= shingle_words - 1
    is_shingle_end[words.offsets[1:][words.counts > 0] - 1] = True
    ngrams = words.grams(words.hashes(lower=True), shingle_words)[is_shingle_end]
    distinct, shingle_idx = np.unique(ngrams, return_inverse=True)
    pair_keys = np.sort(words.texts()[is_shingle_end] << 32 | shingle_idx)
    pair_keys = pair_keys[run_offsets(pair_keys)[:-1]]
    return (
        distinct,
        pair_keys & 0xFFFFFFFF,
        np.searchsorted(pair_keys, np.arange(len(rows) + 1) << 32),
    )


def _profiles(blocks: Blocks, shingle_words: int, percent: int) -> DataFrame:
    """Build one profile row per document. Match candidates also get the `shingles` they share with
    other documents, their `prefix`, and the `digest` that identifies their node."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the percentage must be 1 to 100"
        )

    def extract_shingles(rows: pa.Table) -> np.ndarray:
        distinct, shingle_idx, _ = _shingle_sets(rows, shingle_words)
        return distinct[shingle_idx]

    counts = materialize(count_repeated_keys(blocks, extract_shingles, blocks.n_words))
    return materialize(
        blocks.revisit(
            counts, partial(_profile_block, shingle_words, percent), _PROFILE_SCHEMA
        )
    )


def _profile_block(
    shingle_words: int, percent: int, block: int, rows: pa.Table, joined: pa.Table
) -> pa.Table:
    distinct, shingle_idx, offsets = _shingle_sets(rows, shingle_words)
    doc_freqs = unpack_joined_counts(joined)[shingle_idx]
    sizes = np.diff(offsets)
    singleton_counts = row_sums(doc_freqs == 0, offsets)
    prefix_lengths = sizes * (100 - percent) // 100 + 1
    digests, shared_sets, prefixes = ([None] * len(rows) for _ in range(3))
    for row in np.flatnonzero((singleton_counts < prefix_lengths) & (sizes > 0)):
        doc_slice = slice(offsets[row], offsets[row + 1])
        shingles = distinct[shingle_idx[doc_slice]]
        freq_order = np.argsort(doc_freqs[doc_slice], kind="stable")
        shared_sets[row] = shingles[doc_freqs[doc_slice] > 0].tobytes()
        digests[row] = hashlib.blake2b(
            sizes[row].tobytes() + shared_sets[row], digest_size=16
        ).digest()
        prefixes[row] = shingles[
            freq_order[singleton_counts[row] : prefix_lengths[row]]
        ].view(np.int64)
    return pa.table(
        {
            "doc_id": rows["doc_id"].cast(pa.int64()),
            "block": np.full(len(rows), block),
            "row": np.arange(len(rows)),
            "n_shingles": sizes,
            "content": row_sums(
                (distinct >> 32).astype(np.int64)[shingle_idx], offsets
            ),
            "digest": pa.array(digests, pa.binary()),
            "shingles": pa.array(shared_sets, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )


def _build_classes(
    profiles: DataFrame, percent: int, find_links: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Return each linked `digest` with its `n_links` and its component's representative, `first`."""
    nodes = _build_nodes(profiles)
    edges = find_links(nodes, percent)
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    copies_match_expr = f"100 * n_shared >= {percent} * (2 * n_shingles - n_shared)"
    labeled_nodes = materialize(
        nodes.join(connected_components(edges.select("node", "root")), "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(component, node) AS component",
            f"if({copies_match_expr}, copies - 1, 0) + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    representatives = labeled_nodes.groupBy("component").agg(
        F.min("first").alias("first")
    )
    return lookup(labeled_nodes.drop("first"), representatives, "component").drop(
        "component"
    )


def _build_nodes(profiles: DataFrame) -> DataFrame:
    """Deduplicate by `digest`, keeping the row count (`copies`) and a representative (`first`)."""
    sort_key = (
        "struct(doc_id IS NULL AS unnamed, doc_id, content, block + row AS place)"
    )
    return materialize(
        profiles.filter("digest IS NOT NULL")
        .groupBy("digest", "n_shingles")
        .agg(
            expr("min(block + row) AS node"),
            expr(f"min({sort_key}) AS first"),
            count("*").alias("copies"),
            first("shingles").alias("shingles"),
            first("prefix").alias("prefix"),
        )
        .withColumn("n_shared", expr("length(shingles) div 8"))
    )


def _all_links(nodes: DataFrame, percent: int) -> DataFrame:
    """Return each linked `node` per tile, with its local `root` and partial count of `links`."""
    return _compare_groups(
        nodes, *_group_by_prefix(nodes, percent), percent, _all_cell_pairs
    )


def _spanning_links(nodes: DataFrame, percent: int) -> DataFrame:
    """Return enough links to give the same components as `_all_links`, but not the same counts.

    In groups with many cells, each cell is first compared only with the next. Nodes that this pass
    connects into a large component then only need comparing with nodes outside that component.
    """
    grouped, postings = _group_by_prefix(nodes, percent)
    large_groups = grouped.filter(
        col("group.cells") > settings.LARGE_GROUP_CELLS.of(nodes)
    )
    if large_groups.isEmpty():
        return _compare_groups(nodes, grouped, postings, percent, _all_cell_pairs)
    adjacent_links = _compare_groups(
        nodes, large_groups, postings, percent, _adjacent_cell_pairs
    )
    components = connected_components(adjacent_links.select("node", "root"))
    labeled_nodes = materialize(grouped.join(components, "node", "left"))
    is_large = _weight() > settings.CELL_SHINGLES.of(nodes)
    component_flags = (
        labeled_nodes.dropna(subset="component")
        .groupBy("component")
        .agg(is_large.alias("large"))
    )
    component_group = expr("struct(group.band, component AS leader, true AS joined)")
    group = when(col("large"), component_group).otherwise(
        col("group").dropFields("cells")
    )
    regrouped = _with_cell_counts(
        lookup(labeled_nodes, component_flags, "component", "left"), group
    )
    return adjacent_links.unionByName(
        _compare_groups(nodes, regrouped, postings, percent, _all_cell_pairs)
    )


def _group_by_prefix(nodes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Return the `group` of each `node` that shares a prefix shingle, and those shingles' postings."""
    # The epsilon stops rounding from putting sizes exactly at the threshold ratio two bands apart.
    band = floor(log(100 / percent + 1e-6, "n_shingles")).alias("band")
    postings = nodes.select("node", explode("prefix").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    postings = materialize(
        lookup(postings, shingle_stats.filter("n > 1").drop("n"), "shingle")
    )
    leaders = postings.groupBy("node").agg(F.min("leader").alias("leader"))
    group = struct(band, "leader", lit(False).alias("joined"))
    return _with_cell_counts(nodes.join(leaders, "node"), group), postings.drop(
        "leader"
    )


def _weight() -> Column:
    return F.sum(greatest("n_shingles", lit(_MIN_WEIGHT)))


def _with_cell_counts(nodes: DataFrame, group: Column) -> DataFrame:
    """Return each `node` with its `group` struct, extended with the group's number of `cells`."""
    grouped = materialize(nodes.select("node", "n_shingles", group.alias("group")))
    n_cells = least(ceil(_weight() / settings.CELL_SHINGLES.of(nodes)), count("*"))
    with_counts = lookup(
        grouped, grouped.groupBy("group").agg(n_cells.alias("cells")), "group"
    )
    return materialize(
        with_counts.selectExpr("node", "n_shingles", "struct(group.*, cells) AS group")
    )


def _compare_groups(
    nodes: DataFrame,
    grouped: DataFrame,
    postings: DataFrame,
    percent: int,
    select_cell_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find links in the tiles that `select_cell_pairs` chooses for the candidate group pairs."""
    tiles = _tiles(
        nodes, grouped, select_cell_pairs(_candidate_group_pairs(grouped, postings))
    )
    return materialize(_link_tiles(tiles, percent))


def _candidate_group_pairs(grouped: DataFrame, postings: DataFrame) -> DataFrame:
    """Return distinct group pairs (`a`, `b`) that share a prefix shingle, are in the same or
    adjacent bands, and are not already known to be connected."""
    shingles = materialize(
        postings.join(grouped, "node").select("shingle", "group").distinct()
    )
    lower = shingles.selectExpr(
        "shingle", "explode(array(group.band, group.band + 1)) AS band", "group AS a"
    )
    upper = shingles.selectExpr("shingle", "group.band", "group AS b")
    candidate_filter = "a <= b AND NOT (a.joined AND b.joined AND a.leader = b.leader)"
    pairs = tiled_join(lower, upper, ["shingle", "band"]).filter(candidate_filter)
    return pairs.select("a", "b").distinct()


def _all_cell_pairs(groups: DataFrame) -> DataFrame:
    pairs = groups.withColumn("i", explode_range("a.cells")).withColumn(
        "j", explode_range("b.cells")
    )
    return pairs.filter("a < b OR i <= j")


def _adjacent_cell_pairs(groups: DataFrame) -> DataFrame:
    cells = groups.withColumn("i", explode_range("a.cells"))
    return cells.withColumn("j", expr("(i + 1) % b.cells"))


def _tiles(nodes: DataFrame, grouped: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build tiles with the members of cell `i` of group `a` as `left` and cell `j` of `b` as `right`.
    Each side includes its `Cell` core. The right side is null when a cell is paired with itself.
    """
    member = struct("node", "copies", "n_shingles", "n_shared", "shingles")
    cells = materialize(
        nodes.join(grouped.select("node", "group"), "node")
        .groupBy(
            expr("struct(group, pmod(xxhash64(digest), group.cells) AS slice) AS cell")
        )
        .agg(collect_list(member).alias("members"))
        .transform(_with_cores)
    )
    join_key_exprs = (
        "struct(a AS group, i AS slice) AS one",
        "struct(b AS group, j AS slice) AS other",
    )
    pairs = materialize(pairs.selectExpr(*join_key_exprs))
    tiles = lookup(pairs, cells.toDF("one", "left", "left_core"), "one")
    tiles = lookup(tiles, cells.toDF("other", "right", "right_core"), "other")
    cells_differ = col("one") != col("other")
    tiles = tiles.withColumns(
        {c: when(cells_differ, col(c)) for c in ("right", "right_core")}
    )
    return tiles.repartition(tasks_for(pairs, pairs.count()), "one", "other").drop(
        "one", "other"
    )


def _with_cores(cells: DataFrame) -> DataFrame:
    """Add each cell's `core` and delta-encode its `members` against it."""

    def encode_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_cells = [Cell.of(members.values) for members in batch["members"]]
            members = pa.ListArray.from_arrays(
                lengths_to_offsets([len(cell.members) for cell in encoded_cells]),
                pa.concat_arrays([cell.members for cell in encoded_cells]),
                batch["members"].type,
            )
            cores = pa.array(
                [cell.core.tobytes() for cell in encoded_cells], pa.binary()
            )
            yield pa.record_batch(
                [batch["cell"], members, cores], ["cell", "members", "core"]
            )

    return cells.mapInArrow(encode_cells, cells.withColumn("core", lit(b"")).schema)


def _link_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    def read_cells(batch: pa.RecordBatch, side: str) -> Iterator[Cell | None]:
        for members, core in zip(batch[side], batch[f"{side}_core"].to_pylist()):
            yield (
                None
                if core is None
                else Cell(members.values, np.frombuffer(core, np.uint64))
            )

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_pairs = zip(read_cells(batch, "left"), read_cells(batch, "right"))
            tile_links = [link_tile(left, right, percent) for left, right in cell_pairs]
            yield pa.record_batch(
                list(np.hstack(tile_links)), ["node", "root", "links"]
            )

    return tiles.mapInArrow(link_batches, "node long, root long, links long")
