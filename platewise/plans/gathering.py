"""Pre-partitioning for aggregations whose partial results are larger than their input."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from platewise import settings
from platewise.plans.joins import SkewedFacts
from platewise.plans.scratch import materialize_with


class KeyPartitioner:
    """Repartitions rows by key before aggregating, so that grouping needs no further shuffle.

    Hot keys with too many rows are not repartitioned. Their partial results are shuffled instead.
    """

    def __init__(self, df: DataFrame, key: str, num_partitions: int):
        self.key, self.tasks = key, num_partitions
        hot_keys = (
            df.groupBy(key).count().filter(col("count") > settings.GATHERED_ROWS.of(df))
        )
        self._large_keys, metrics = materialize_with(
            hot_keys.select(key), keys=count("*")
        )
        self._has_large_keys = bool(metrics["keys"])

    def apply(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute `aggregate(df)`. The function must process each key independently."""
        skewed_parts = []
        if self._has_large_keys:
            facts = SkewedFacts(df, self.key)
            skewed_parts.append(facts.join_stored(self._large_keys, "left_semi"))
            df = facts.join_stored(self._large_keys, "left_anti")
        parts = [df.repartition(self.tasks, self.key), *skewed_parts]
        return reduce(DataFrame.unionByName, map(aggregate, parts))
