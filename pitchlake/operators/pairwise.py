"""Fit one rating per competitor from head-to-head results, with pairs and ratings both distributed.

The ratings minimize ``sum(loss(rating[a] - rating[b])) + penalty / 2 * sum(rating ** 2)`` for a convex
loss. The solver uses conjugate gradients with a diagonal preconditioner and Newton step sizes (Daniel,
1967). Each iteration is one Spark query that joins the ratings to the pairs, aggregates per competitor and
materializes the result; only a few scalar metrics are collected to the driver.

The pairs are shuffled once into a 2D grid, hashing ``a`` to a row and ``b`` to a column. Each rating is then
replicated only to the cells that need it, so even a competitor in a third of all pairs is spread across tasks.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.session import changed_settings
from pitchlake.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)


class NotConvergedError(RuntimeError):
    """Raised when the ratings do not converge within the iteration limit."""


@dataclass(frozen=True)
class PairLoss:
    """A pairwise loss defined by its first and second derivatives, as SQL over the pair's columns and ``margin``.

    ``max_move`` caps the change in any rating per iteration, for losses with non-constant curvature.
    """

    slope: str
    curvature: str
    max_move: float = float("inf")


@dataclass(frozen=True)
class PairGrid:
    """Cached pairs partitioned by ``cell``. See :func:`pair_grid`."""

    pairs: DataFrame
    partitions: int

    def with_ratings(self, state: DataFrame) -> DataFrame:
        """Join ``state`` (competitor, rating, direction and ``cells``, in that order) to both sides of each pair."""
        replicated_state = (
            state.withColumn("cells", F.explode("cells"))
            .repartition(self.partitions, "cells")
            .hint("shuffle_hash")
        )
        rated_pairs = self.pairs
        for side in "ab":
            rated_pairs = rated_pairs.join(
                replicated_state.toDF(
                    side, f"rating_{side}", f"direction_{side}", "cell"
                ),
                ["cell", side],
            )
        return rated_pairs


@contextmanager
def pair_grid(pairs: DataFrame) -> Iterator[PairGrid]:
    """Partition pairs by grid cell and cache them until the context exits. Cells are recomputed on executor loss."""
    spark = pairs.sparkSession
    num_partitions = max(
        pairs.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    grid_size = 2 * math.isqrt(num_partitions) + 1
    cell = F.expr(
        f"pmod(xxhash64(a), {grid_size}) * {grid_size} + pmod(xxhash64(b), {grid_size})"
    )
    # Without this setting, Spark would reshuffle for a join on cell and competitor.
    with changed_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        partitioned_pairs = (
            pairs.withColumn("cell", cell).repartition(num_partitions, "cell").persist()
        )
        try:
            # The planner only sees the cache's partitioning once it is populated.
            partitioned_pairs.count()
            yield PairGrid(partitioned_pairs, num_partitions)
        finally:
            partitioned_pairs.unpersist()


def fit_ratings(
    pairs: DataFrame,
    loss: PairLoss,
    penalty: float,
    *,
    tolerance: float = 1e-10,
    max_iterations: int = 500,
) -> DataFrame:
    """Return ``competitor`` and ``rating`` for every competitor in columns ``a`` and ``b`` of ``pairs``.

    ``pairs`` is scanned once per iteration, so it should be aggregated and materialized. The fit has converged
    when no per-rating Newton step exceeds ``tolerance``. The tolerance is relative to the largest absolute
    rating once that exceeds 1.
    """
    competitor_aggs = [
        F.expr("max(rating) AS rating"),
        F.expr("max(direction) AS direction"),
        F.expr(f"sum(slope) + {penalty} * max(rating) AS gradient"),
        F.expr(f"sum(curvature) + {penalty} AS curvature"),
        F.expr(f"sum(response) + {penalty} * max(direction) AS response"),
        F.expr("collect_set(cell) AS cells"),
    ]
    metric_exprs = [
        F.expr(
            "nvl(max(abs(gradient / curvature)) / greatest(max(abs(rating)), 1), 0) AS error"
        ),
        F.expr("max(abs(direction)) AS longest"),
        F.expr("sum(direction * gradient) AS descent"),
        F.expr("sum(direction * response) AS bend"),
        F.expr("sum(response * gradient / curvature) AS overlap"),
        F.expr("sum(response * response / curvature) AS overlap_per_step"),
    ]
    with pair_grid(pairs) as grid:
        rated_pairs = grid.pairs.selectExpr(
            "*",
            *(
                f"0D AS {name}_{side}"
                for name in ("rating", "direction")
                for side in "ab"
            ),
        )
        for iteration in range(max_iterations):
            state, metrics = materialize_with_metrics(
                _compute_pair_derivatives(rated_pairs, loss)
                .groupBy("competitor")
                .agg(*competitor_aggs),
                *metric_exprs,
            )
            if metrics["error"] <= tolerance:
                log.info("ratings converged after %d iterations", iteration)
                return state.select("competitor", "rating")
            rated_pairs = grid.with_ratings(
                _conjugate_gradient_step(state, metrics, loss.max_move)
            )
    raise NotConvergedError(
        f"ratings did not settle within {tolerance} in {max_iterations} iterations"
    )


def _compute_pair_derivatives(rated_pairs: DataFrame, loss: PairLoss) -> DataFrame:
    """Compute each pair's contribution to the loss derivatives of both its competitors.

    ``response`` is the Hessian-vector product: the change in gradient per unit step along the search direction.
    """
    side_exprs = (
        f"struct({side} AS competitor, rating_{side} AS rating, direction_{side} AS direction, "
        f"{sign}slope AS slope, curvature, curvature * (direction_{side} - direction_{opponent}) AS response)"
        for side, opponent, sign in (("a", "b", "+"), ("b", "a", "-"))
    )
    return (
        rated_pairs.selectExpr("*", "rating_a - rating_b AS margin")
        .selectExpr("*", f"{loss.slope} AS slope", f"{loss.curvature} AS curvature")
        .selectExpr("cell", f"inline(array({', '.join(side_exprs)}))")
    )


def _conjugate_gradient_step(
    state: DataFrame, metrics: dict[str, float], max_move: float
) -> DataFrame:
    """Update the ratings along the current search direction and compute the next conjugate direction."""
    step_size = momentum = 0.0
    if metrics["bend"] > 0:
        max_step = max_move / metrics["longest"]
        step_size = -metrics["descent"] / metrics["bend"]
        if abs(step_size) <= max_step:
            momentum = (
                metrics["overlap"] + step_size * metrics["overlap_per_step"]
            ) / metrics["bend"]
        else:
            step_size = max_step if step_size > 0 else -max_step
    return state.selectExpr(
        "competitor",
        f"rating + {step_size}D * direction",
        f"{momentum}D * direction - (gradient + {step_size}D * response) / curvature",
        "cells",
    )
