"""A solver for linear systems in which businesses are coupled through their common users."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platewise.plans.joins import SkewedFacts
from platewise.plans.scratch import LoopScratch, materialize, materialize_with

MAX_STEPS = 1_000


def solve_through_users(edges: DataFrame, equations: DataFrame) -> DataFrame:
    """Solve `diagonal(a) * x(a) - sum of n(u, a) * coupling(u) * n(u, b) * x(b) = target(a)`.

    `edges` is a materialized table of `user_id`, `business_id`, `n` and `coupling`. `equations` has
    one row per business in `edges`, with `diagonal`, `target` and a residual `tolerance`. The
    system must be positive definite. Returns `equations` with the solution in column `x`.

    Uses the Chronopoulos and Gear (1989) variant of conjugate gradients with diagonal
    preconditioning, which takes one pass per iteration. The matrix-vector product aggregates from
    businesses to users and back, so each iteration is linear in the number of edges and never
    generates business pairs.
    """
    self_coupling = edges.groupBy("business_id").agg(
        expr("sum(n * n * coupling) AS own")
    )
    state = materialize(
        equations.join(self_coupling, "business_id").selectExpr(
            *equations.columns,
            "diagonal - own AS pivot",
            "0D AS x",
            "double(target) AS residual",
            "0D AS direction",
            "0D AS direction_image",
        )
    )
    by_business = SkewedFacts(edges, "business_id")
    by_user = SkewedFacts(edges, "user_id")
    previous_rho, alpha = None, None
    scratch = LoopScratch(edges.sparkSession)
    for _ in range(MAX_STEPS):
        with scratch.step():
            state, metrics = materialize_with(
                _with_matvec_product(by_business, by_user, state),
                size=expr("sum(residual * residual / pivot)"),
                curvature=expr("sum(image * residual / pivot)"),
                unsolved=expr("count_if(abs(residual) > tolerance)"),
            )
        if not metrics["unsolved"]:
            return state.select(*equations.columns, "x")
        rho = metrics["size"]
        curvature = metrics["curvature"]
        beta = rho / previous_rho if alpha else 0.0
        alpha = rho / (curvature - beta * rho / alpha) if alpha else rho / curvature
        previous_rho = rho
        state = _update_state(state, beta, alpha)
    raise ArithmeticError(f"no solution within {MAX_STEPS} steps")


def _with_matvec_product(
    by_business: SkewedFacts, by_user: SkewedFacts, state: DataFrame
) -> DataFrame:
    """Add `image`, the product of the matrix and the preconditioned residual."""
    vector = state.selectExpr("business_id", "residual / pivot AS value")
    user_sums = by_business.join_stored(vector).groupBy("user_id")
    user_sums = user_sums.agg(expr("sum(n * coupling * value) AS value"))
    business_groups = by_user.join(user_sums).groupBy("business_id")
    return (
        state.join(
            business_groups.agg(expr("sum(n * value) AS coupled")), "business_id"
        )
        .withColumn("image", expr("diagonal * residual / pivot - coupled"))
        .drop("coupled")
    )


def _update_state(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    direction = f"(residual / pivot + {beta!r}D * direction)"
    direction_image = f"(image + {beta!r}D * direction_image)"
    updates = {
        "direction": direction,
        "direction_image": direction_image,
        "x": f"x + {alpha!r}D * {direction}",
        "residual": f"residual - {alpha!r}D * {direction_image}",
    }
    return state.withColumns({name: expr(sql) for name, sql in updates.items()})
