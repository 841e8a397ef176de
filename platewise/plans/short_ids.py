"""Compact surrogate keys for user and business IDs.

The original IDs are long and random, so they compress poorly and dominate shuffle size in ratings
jobs. A surrogate key is the ID's position in sort order, encoded as a fixed-width string. This
preserves equality and ordering, so a job produces the same rows with either representation.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from platewise import settings
from platewise.plans.joins import lookup
from platewise.plans.ranking import with_row_number
from platewise.plans.scratch import materialize
from platewise.plans.sizing import stored_bytes

# Seven base-36 digits encode 78 billion IDs and, with a prefix, fit in one word of a Spark row.
_SHORT_ID_EXPR = "lpad(conv(_number, 10, 36), 7, '0') AS _short"


def run_with_short_ids(
    job: Callable[..., DataFrame],
    *tables: DataFrame,
    business_columns: Sequence[str] = (),
) -> DataFrame:
    """Run `job(*tables)` on surrogate keys and restore the original IDs in the result.

    The job must use `user_id` and `business_id` values only for comparisons. Prune unused columns
    from the tables first. `business_columns` lists additional output columns with business IDs.
    """
    short_ids = ShortIds(*tables)
    return short_ids.restore(job(*map(short_ids.shorten, tables)), business_columns)


class ShortIds:
    """Map the tables' IDs to surrogate keys. Preserves nulls; a no-op if all tables are small."""

    def __init__(self, *tables: DataFrame):
        self._lists: dict[str, DataFrame] = {}
        if max(map(stored_bytes, tables)) <= settings.SHORT_ID_BYTES.of(tables[0]):
            return
        for key in ("business_id", "user_id"):
            ids = (
                table.selectExpr(f"{key} AS _id")
                for table in tables
                if key in table.columns
            )
            distinct_ids = reduce(DataFrame.union, ids).dropna().distinct()
            numbered_ids = with_row_number(distinct_ids, [], ["_id"], "_number")
            self._lists[key] = materialize(
                numbered_ids.selectExpr("_id", _SHORT_ID_EXPR)
            )

    def shorten(self, rows: DataFrame) -> DataFrame:
        for key, mapping in self._lists.items():
            if key in rows.columns:
                rows = materialize(_replaced(rows, key, mapping))
        return rows

    def restore(
        self, rows: DataFrame, business_columns: Sequence[str] = ()
    ) -> DataFrame:
        for key, mapping in reversed(self._lists.items()):
            for name in rows.columns:
                if name == key or (key == "business_id" and name in business_columns):
                    rows = _replaced(
                        materialize(rows), name, mapping.select("_short", "_id")
                    )
        return rows


def _replaced(rows: DataFrame, name: str, pairs: DataFrame) -> DataFrame:
    joined = lookup(rows, pairs.toDF(name, "_new"), name, "left")
    return joined.drop(name).withColumnRenamed("_new", name).select(rows.columns)
