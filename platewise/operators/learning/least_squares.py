"""Skew-tolerant alternating least squares (ALS): no user or business has to fit in one task.

With one side fixed, each node on the other side gets its factors from its own normal equations.
These are sums over the node's observations, so partial aggregation can build them at any scale.
Equations are much larger than factors, so a node with few observations is aggregated in one task.
Factors are initialized from a hash of the id, so the result does not depend on partitioning.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, expr

from platewise.operators.learning import SEED
from platewise.operators.ratings import VISIT_KEY
from platewise.plans.gathering import KeyPartitioner
from platewise.plans.joins import SkewedFacts
from platewise.plans.scratch import LoopScratch, materialize, materialize_with
from platewise.plans.short_ids import ShortIds
from platewise.plans.sizing import expanding_task_count


def factorise(
    observations: DataFrame,
    rank: int,
    penalty: float,
    sweeps: int,
    unseen_as_zero: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Run `sweeps` ALS iterations and return the `factors` for each `user_id` and `business_id`.

    Each observation adds `weight` times the outer product of the fixed side's factors to the
    left-hand side of a node's normal equations, `target` times those factors to the right-hand side,
    and `penalty` to the diagonal. With `unseen_as_zero`, every possible pair gets an additional
    weight of 1.
    """
    observations = materialize(observations)
    short_ids = ShortIds(observations)
    num_tasks = expanding_task_count(observations)
    init_expr = f"transform(sequence(1, {rank}), i -> xxhash64(user_id, i, {SEED}) / pow(2, 63))"
    init_factors = (
        observations.select("user_id").distinct().withColumn("factors", expr(init_expr))
    )
    observations, init_factors = short_ids.shorten(observations), short_ids.shorten(
        init_factors
    )
    by_user = SkewedFacts(observations, "user_id")
    by_business = SkewedFacts(observations, "business_id")
    tril_indices = [(i, j) for i in range(rank) for j in range(i + 1)]

    def sum_outer_products(weight: str) -> Column:
        sums = (f"sum({weight} * factors[{i}] * factors[{j}])" for i, j in tril_indices)
        return expr(f"array({', '.join(sums)})")

    def materialize_factors(factors: DataFrame) -> tuple[DataFrame, list[float]]:
        """Return the materialized factors and their Gram matrix (zeros unless `unseen_as_zero`)."""
        if not unseen_as_zero:
            return materialize(factors), [0.0] * len(tril_indices)
        factors, stats = materialize_with(factors, products=sum_outer_products("1"))
        return factors, stats["products"]

    def solve_factors(
        partitioner: KeyPartitioner,
        facts: SkewedFacts,
        fixed: DataFrame,
        gram: list[float],
    ) -> DataFrame:
        rhs = ", ".join(f"sum(target * factors[{i}])" for i in range(rank))
        sums = (
            sum_outer_products("weight").alias("left"),
            expr(f"array({rhs})").alias("right"),
            (penalty * count("*")).alias("ridge"),
        )
        terms = facts.join_stored(fixed).select(
            partitioner.key, "weight", "target", "factors"
        )
        equations = partitioner.apply(
            terms, lambda df: df.groupBy(partitioner.key).agg(*sums)
        )
        factors = _make_solver(rank, gram)("left", "right", "ridge")
        return equations.select(partitioner.key, factors.alias("factors"))

    user_partitioner, business_partitioner = (
        KeyPartitioner(observations, key, num_tasks) for key in VISIT_KEY
    )
    users = materialize_factors(init_factors)
    loop = LoopScratch(observations.sparkSession)
    for _ in range(sweeps):
        with loop.step():
            businesses = materialize_factors(
                solve_factors(business_partitioner, by_user, *users)
            )
            users = materialize_factors(
                solve_factors(user_partitioner, by_business, *businesses)
            )
    return short_ids.restore(users[0]), short_ids.restore(businesses[0])


def _make_solver(rank: int, gram: list[float]):
    """Build an Arrow UDF that solves symmetric systems given as row-major lower triangles."""

    def solve(lhs: pa.Array, rhs: pa.Array, ridge: pa.Array) -> pa.Array:
        triangles = lhs.flatten().to_numpy().reshape(len(lhs), -1) + gram
        rows, columns = np.tril_indices(rank)
        systems = np.zeros((len(lhs), rank, rank))
        systems[:, rows, columns] = systems[:, columns, rows] = triangles
        systems += ridge.to_numpy()[:, None, None] * np.eye(rank)
        factors = np.linalg.solve(
            systems, rhs.flatten().to_numpy().reshape(-1, rank, 1)
        )
        return pa.ListArray.from_arrays(np.arange(len(lhs) + 1) * rank, factors.ravel())

    return arrow_udf(solve, "array<double>")
