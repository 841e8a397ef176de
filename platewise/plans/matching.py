"""Match subjects to businesses in their city using tiled sparse matrix multiplication.

Several jobs score a subject (a user or a restaurant) against a business as a sum over shared
features. Joining on the feature would shuffle one row for every term of every sum. Instead, a
city's businesses are split into *column blocks* (`shelf`) and its subjects into *row blocks*
(`block`). Each pair of blocks forms a tile of bounded size, which is multiplied within one task
and emits only its top matches. Larger cities simply have more tiles.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    expr,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from platewise import settings
from platewise.plans import kernels
from platewise.plans.joins import explode_range, fan_out_join, lookup
from platewise.plans.ranking import with_row_number, top_n
from platewise.plans.scratch import materialize
from platewise.plans.sizing import shared, expanding_task_count
from platewise.sources.schemas import LOCATION

_TILE_KEYS = [*LOCATION, "shelf", "block"]


def with_positions(
    businesses: DataFrame, order_by: Column | str = "business_id"
) -> DataFrame:
    """Add each business's zero-based `position` in its city. Higher positions win score ties."""
    numbered = with_row_number(businesses, LOCATION, [order_by], "position")
    return numbered.withColumn("position", col("position") - 1)


def pack_column_blocks(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack `position` and `value` rows into `slots` and `values` per city, `keys` and `shelf`.

    Positions must be unique within a group, so that no array exceeds the column block width.
    """
    width = settings.SHELF_WIDTH.of(cells)
    cell = expr(f"struct(int(position % {width}) AS slot, double(value) AS value)")
    return (
        cells.groupBy(*LOCATION, *keys, expr(f"position div {width}").alias("shelf"))
        .agg(collect_list(cell).alias("cells"))
        .selectExpr(
            *LOCATION, *keys, "shelf", "cells.slot AS slots", "cells.value AS values"
        )
    )


def unpack_column_blocks(packed: DataFrame) -> DataFrame:
    """Invert `pack_column_blocks`, returning one row per `position` and `value`."""
    width = settings.SHELF_WIDTH.of(packed)
    cells = packed.withColumn("cell", explode(arrays_zip("slots", "values")))
    unpacked = cells.selectExpr(
        "*", f"shelf * {width} + cell.slots AS position", "cell.values value"
    )
    return unpacked.drop("shelf", "slots", "values", "cell")


def sum_column_blocks(
    packed: DataFrame,
    keys: Sequence[str],
    keys_df: DataFrame | None = None,
    each: Sequence[str] = (),
) -> DataFrame:
    """Sum packed rows per city, `keys` and column block, with map-side partial aggregation.

    If `keys_df` is given, keep only the sums whose city and `keys` appear in it, replicated for
    every distinct value of its `each` columns in the matching rows.
    """
    group_keys = [*keys, *LOCATION]
    df = packed.select(*group_keys, "shelf", "slots", "values")
    partial = df.mapInArrow(kernels.sum_strips, df.schema).repartition(*group_keys)
    if keys_df is not None:
        partial = partial.join(
            keys_df.select(*group_keys, *each).distinct().hint("shuffle_hash"),
            group_keys,
        )
    sort_keys = [*group_keys, *each, "shelf"]
    sorted_df = partial.select(*sort_keys, "slots", "values").sortWithinPartitions(
        sort_keys
    )
    return sorted_df.mapInArrow(kernels.sum_strips, sorted_df.schema)


def match_in_city(
    subject_features: DataFrame,
    target_features: DataFrame,
    targets: DataFrame,
    k: int | None,
    *,
    measure: Callable = kernels.normalised,
    oversized: Column | None = None,
    summed: bool = True,
) -> DataFrame:
    """Score each subject against the businesses in its city that share a feature with it.

    All three inputs have `city` and `state` columns, plus:

    subject_features: `subject`, `subject_norm`, `feature`, `weight`, and `own_position`, which
        optionally identifies a business to exclude from the subject's matches.
    target_features: the output of `pack_column_blocks` by `feature`, so a tile receives one row
        per feature. If `summed` is False, a feature has many rows, which are summed before scoring.
    targets: `business_id`, `position` and `target_norm` for every business with features.

    The result has `subject`, `business_id`, the location, `product` and `score`, which is `measure`
    of the product and both norms. If `k` is set, it has each subject's top `k` and their `rank`.
    Subjects matching `oversized` have too many feature rows for a tile and are scored by a join.
    """
    subject_features = shared(subject_features)
    targets = shared(targets)
    if summed:
        target_features = shared(target_features)
    if oversized is None:
        matches = _match_in_tiles(
            subject_features, target_features, targets, k, measure, summed
        )
    else:
        tiled = _match_in_tiles(
            subject_features.where(~oversized),
            target_features,
            targets,
            k,
            measure,
            summed,
        )
        if not summed:
            target_features = shared(
                sum_column_blocks(
                    target_features, ["feature"], subject_features.where(oversized)
                )
            )
        joined = _match_by_join(
            subject_features.where(oversized), target_features, targets, measure
        )
        matches = tiled.unionByName(joined)
    if k is not None:
        matches = top_n(matches, ["subject"], [desc("score"), desc("position")], k)
    return matches.drop("position")


def _match_in_tiles(
    subject_features: DataFrame,
    target_features: DataFrame,
    targets: DataFrame,
    k: int | None,
    measure: Callable,
    summed: bool = True,
) -> DataFrame:
    widths = settings.SHELF_WIDTH.of(subject_features), settings.PANEL_WIDTH.of(
        subject_features
    )
    height_setting = (
        settings.TILE_ROWS if summed or k is None else settings.TALL_TILE_ROWS
    )
    grids = materialize(
        _grid_sizes(subject_features, targets, height_setting.of(subject_features))
    )

    # Send each row block to every column block as one row, far cheaper than shuffling row by row.
    entry = expr(
        "struct(subject, subject_norm, feature, double(weight) AS weight, own_position)"
    )
    block_id = expr("pmod(xxhash64(subject), blocks)")
    bucketed = lookup(subject_features, grids, LOCATION).withColumn("block", block_id)
    row_blocks = bucketed.groupBy(*LOCATION, "shelves", "block").agg(
        collect_list(entry).alias("tastes")
    )
    left = row_blocks.withColumn("shelf", explode_range("shelves")).select(
        *_TILE_KEYS, "tastes"
    )

    # A tile receives only the features that its row block uses, plus one row of business labels.
    if summed:
        feature = explode_outer(array_distinct("tastes.feature")).alias("feature")
        used_features = shared(row_blocks.select(*LOCATION, "block", feature))
        tile_features = fan_out_join(
            target_features, used_features, [*LOCATION, "feature"]
        )
    else:
        tile_features = sum_column_blocks(
            target_features, ["feature"], bucketed, each=["block"]
        )
    labels = (
        _column_block_labels(targets)
        .join(grids, LOCATION)
        .withColumn("block", explode_range("blocks"))
    )
    right = tile_features.select(*_TILE_KEYS, "feature", "slots", "values").unionByName(
        labels.drop("blocks", "shelves"), allowMissingColumns=True
    )
    tile_inputs = right.unionByName(left, allowMissingColumns=True)

    def score_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        row_block = tile.select(["tastes"]).drop_null()
        column_block = tile.drop_columns("tastes").filter(tile["tastes"].is_null())
        yield from kernels.score_tile(row_block, column_block, *widths, k, measure)

    tiles = _group_by_tile(tile_inputs, expanding_task_count(subject_features))
    return tiles.applyInArrow(score_group, from_arrow_schema(kernels.MATCH_SCHEMA))


def _grid_sizes(
    subject_features: DataFrame, targets: DataFrame, tile_height: int
) -> DataFrame:
    """Count the row blocks (`blocks`) and column blocks (`shelves`) of each city that has both."""
    combined = subject_features.select(LOCATION).unionByName(
        targets.select(*LOCATION, "position"), allowMissingColumns=True
    )
    row_blocks_expr = f"ceil(count_if(position IS NULL) / {tile_height}) AS blocks"
    column_blocks_expr = (
        f"max(position) div {settings.SHELF_WIDTH.of(combined)} + 1 AS shelves"
    )
    sizes = combined.groupBy(LOCATION).agg(
        expr(row_blocks_expr), expr(column_blocks_expr)
    )
    return sizes.where("blocks > 0 AND shelves > 0")


def _column_block_labels(targets: DataFrame) -> DataFrame:
    """Return each column block's occupied `slots`, business IDs (`labels`) and norms (`values`)."""
    width = settings.SHELF_WIDTH.of(targets)
    entry = expr(f"struct(int(position % {width}) AS slot, business_id, target_norm)")
    return (
        targets.groupBy(*LOCATION, expr(f"position div {width}").alias("shelf"))
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .selectExpr(
            *LOCATION,
            "shelf",
            "entries.slot AS slots",
            "CAST(entries.target_norm AS ARRAY<DOUBLE>) AS values",
            "entries.business_id AS labels",
        )
    )


def _group_by_tile(df: DataFrame, num_partitions: int) -> GroupedData:
    # A leading hash lets the sort distinguish most tiles without comparing city names.
    keys = ["tile_hash", *_TILE_KEYS]
    # Set the partition count, or Spark would coalesce by byte size, a poor proxy for compute cost.
    return (
        df.withColumn("tile_hash", xxhash64(*_TILE_KEYS))
        .repartition(num_partitions, *keys)
        .groupBy(keys)
    )


def _match_by_join(
    subject_features: DataFrame,
    target_features: DataFrame,
    targets: DataFrame,
    measure: Callable,
) -> DataFrame:
    weights = subject_features.select(
        *LOCATION, "feature", "subject", "subject_norm", "weight"
    )
    excluded = subject_features.selectExpr("subject", "own_position AS position")
    products = (
        unpack_column_blocks(
            fan_out_join(target_features, weights, [*LOCATION, "feature"])
        )
        .groupBy(*LOCATION, "subject", "subject_norm", "position")
        .agg(expr("sum(value * weight) AS product"))
        .join(excluded, ["subject", "position"], "left_anti")
    )
    score = measure(col("product"), col("subject_norm"), col("target_norm"))
    scored = products.join(targets, [*LOCATION, "position"]).withColumn("score", score)
    return scored.select(kernels.MATCH_SCHEMA.names)
