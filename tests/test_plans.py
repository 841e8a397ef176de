"""Skew-resistant plan primitives match their standard equivalents and split hot keys."""

from fractions import Fraction
from itertools import combinations
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from platewise.operators import aspects, ratings, search
from platewise.plans import joins, matching, scratch
from platewise.plans.components import connected_components
from platewise.plans.overlap import overlapping_pairs
from platewise.plans.ranking import with_row_number, top_n
from platewise.sources.tables import read_table, read_tables
from tests.support import collect_sorted_rows


def make_skewed_df(spark, num_rows: int = 600):
    """Build a DataFrame in which 50% of rows have key 0 and 10% have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 = 1 THEN NULL ELSE id % 37 END AS key"
    )
    return spark.range(num_rows, numPartitions=12).selectExpr("id", key_expr)


def count_hot_key_partitions(df) -> int:
    key_partitions = df.select("key", spark_partition_id()).collect()
    return len({partition for key, partition in key_partitions if key == 0})


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(tight_spark, how):
    fact_df = make_skewed_df(tight_spark)
    lookup_df = tight_spark.range(30).selectExpr("id % 20 AS key", "id AS value")
    assert collect_sorted_rows(
        joins.lookup(fact_df, lookup_df, "key", how)
    ) == collect_sorted_rows(fact_df.join(lookup_df, "key", how))


def test_lookup_distributes_duplicate_hot_key_rows_across_partitions(tight_spark):
    duplicates_df = make_skewed_df(tight_spark).select("key")
    lookup_df = tight_spark.range(5).toDF("key")
    assert count_hot_key_partitions(duplicates_df.join(lookup_df, "key")) == 1
    assert count_hot_key_partitions(joins.lookup(duplicates_df, lookup_df, "key")) == 3


def test_tiled_join_matches_plain_join_and_splits_hot_key(tight_spark):
    left_df = make_skewed_df(tight_spark, 100)
    right_df = make_skewed_df(tight_spark, 60).toDF("other", "key")
    joined_df = joins.tiled_join(left_df, right_df, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert count_hot_key_partitions(joined_df) == 3


def test_lookup_stored_broadcasts_only_small_tables(
    spark, tight_spark, awkward_dir, capsys
):
    def is_broadcast(session) -> bool:
        words_df = session.range(9).selectExpr("string(id) AS word")
        joined_df = joins.lookup_stored(
            words_df, read_table(session, awkward_dir, "stop_words"), "word"
        )
        return "SortMergeJoin" not in capture_plan(joined_df, capsys)

    assert is_broadcast(spark) and not is_broadcast(tight_spark)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_distributed_row_number_matches_window_function(tight_spark, by):
    df = make_skewed_df(tight_spark)
    order_by = [desc(col("id") % 7), "id"]
    window = Window.partitionBy(*by).orderBy(*order_by)
    expected_df = df.withColumn("place", row_number().over(window))
    assert collect_sorted_rows(
        with_row_number(df, by, order_by, "place")
    ) == collect_sorted_rows(expected_df)


def test_top_n_limits_before_shuffle_or_uses_distributed_ranking(spark, capsys):
    df = make_skewed_df(spark, 3_000)
    assert "Partial" in capture_plan(top_n(df, ["key"], ["id"], 3), capsys)
    large_top_n_df = top_n(df, ["key"], ["id"], 1_200).filter("key = 0")
    assert collect_sorted_rows(large_top_n_df, "rank") == [
        (rank,) for rank in range(1, 1_201)
    ]


@pytest.mark.parametrize(
    "min_shared, min_jaccard", [(1, 0), (3, 0), (2, "1/5"), (3, "1/2")]
)
def test_overlap_join_finds_all_qualifying_pairs(any_spark, min_shared, min_jaccard):
    rng, threshold = Random(3), Fraction(min_jaccard)
    sets = [
        {int(rng.paretovariate(0.6)) for _ in range(rng.randint(1, 16))}
        for _ in range(70)
    ]
    members = [
        (set_id, element, 1)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    pairs_df = overlapping_pairs(
        any_spark.createDataFrame(members, ["owner", "element", "weight"]),
        min_shared,
        threshold,
    )
    assert collect_sorted_rows(pairs_df, "owner_a", "owner_b", "shared", "jaccard") == [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if len(set_a & set_b) >= max(min_shared, threshold * len(set_a | set_b))
    ]


def test_column_blocks_are_fully_aggregated_across_small_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    cells_df = make_skewed_df(session).selectExpr(
        "'Alton' city",
        "'AA' state",
        "id",
        "nvl(key, 1) feature",
        "id % 9 * 99 position",
        "2 value",
    )
    summed_df = matching.sum_column_blocks(
        matching.pack_column_blocks(cells_df, ["id", "feature"]), ["feature"]
    )
    assert collect_sorted_rows(summed_df, "feature", "shelf") == sorted(
        set(collect_sorted_rows(summed_df, "feature", "shelf"))
    )
    expected_df = cells_df.groupBy("feature", "position").sum("value")
    assert collect_sorted_rows(
        matching.unpack_column_blocks(summed_df), "feature", "position", "value"
    ) == collect_sorted_rows(expected_df)


def test_connected_components_converges_on_long_path(spark):
    path = Random(5).sample(range(10, 310), 300)
    edges_df = spark.createDataFrame(
        [*zip(path, path[1:]), (1, 2), (3, 2), (4, 4)], "a INT, b INT"
    )
    expected = [(1, 1), (2, 1), (3, 1)] + [(node, 10) for node in sorted(path)]
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_aspect_scoring_shuffles_once_without_python_udfs(
    spark, awkward_dir, lexicon, capsys
):
    scores_df = aspects.review_aspect_scores(
        read_table(spark, awkward_dir, "reviews"), lexicon
    )
    plan = capture_plan(scores_df, capsys)
    assert plan.count("hashpartitioning") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_profiles_shuffle_only_partial_sums(spark, awkward_dir, lexicon, capsys):
    profiles_df = aspects.aspect_profile(
        read_table(spark, awkward_dir, "reviews"), lexicon
    )
    exchanges = [
        node
        for node in capture_plan(profiles_df, capsys).split("\n\n")
        if ") Exchange" in node
    ]
    assert len(exchanges) == 1 and "text" not in exchanges[0]


def test_search_joins_city_businesses_before_matching_keywords(
    spark, awkward_dir, capsys
):
    businesses_df, reviews_df = read_tables(spark, awkward_dir, "businesses", "reviews")
    profiles_df = businesses_df.selectExpr(
        "business_id", *(f"0D AS {name}" for name in aspects.ASPECTS)
    )
    result_df = search.visitor_top_k(
        businesses_df, reviews_df, profiles_df, "Alton", "AA", "pizza", 8
    )
    keyword_nodes = [
        node
        for node in capture_plan(result_df, capsys).split("\n\n")
        if "arrays_overlap" in node
    ]
    assert (
        len(keyword_nodes) == 1 and "Join condition: arrays_overlap" in keyword_nodes[0]
    )


def test_loop_scratch_retains_only_latest_iteration(spark):
    loop = scratch.LoopScratch(spark)
    df = spark.range(1, numPartitions=1)
    paths = []
    for _ in range(3):
        with loop.step():
            df = scratch.materialize(df.selectExpr("id + 1 AS id"))
        paths.append(Path(df.inputFiles()[0].removeprefix("file:")))
    assert collect_sorted_rows(df) == [(3,)] and [path.exists() for path in paths] == [
        False,
        False,
        True,
    ]


def test_rating_matrix_prunes_text_column(spark, awkward_dir, capsys):
    plan = capture_plan(
        ratings.rating_matrix(read_table(spark, awkward_dir, "reviews")), capsys
    )
    assert "ReadSchema: struct<user_id:string,business_id:string,stars:int>" in plan
    assert "IsNotNull(stars)" in plan


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(scratch.CHECKPOINT_DIR, str(tmp_path))
    (tmp_path / "foreign").touch()

    def write_scratch_file() -> Path:
        return Path(
            scratch.materialize(session.range(1)).inputFiles()[0].removeprefix("file:")
        )

    unscoped_file = write_scratch_file()
    with scratch.scratch_scope(session):
        scoped_file = write_scratch_file()
        assert scoped_file.exists() and scoped_file.is_relative_to(tmp_path)
    assert (
        unscoped_file.exists()
        and (tmp_path / "foreign").exists()
        and not scoped_file.exists()
    )
