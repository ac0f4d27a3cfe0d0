"""Absorption probabilities of many small Markov chains."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def absorption_probabilities(
    transitions: DataFrame, chain_col: str, num_absorbing: int
) -> DataFrame:
    """Compute the probability of reaching each absorbing state, per chain and transient state.

    ``transitions`` has ``chain_col``, ``state``, either ``next_state`` or ``ending`` (a zero-based absorbing state),
    and ``moves`` (the transition count). Every state must be able to reach an absorbing state. The result has
    ``chain_col``, ``state``, ``moves`` (the outgoing transition count) and the probability array ``chances``.

    Transitions are pre-aggregated, so a chain's size depends on its number of states, not observations.
    States are eliminated one at a time (Grassmann, Taksar and Heyman, 1985). The algorithm is subtraction-free,
    so an unreachable absorbing state gets a probability of exactly 0.
    """

    def solve_chain(source, target, counts):
        num_transient = source.max() + 1
        matrix = np.zeros((num_transient, num_transient + num_absorbing))
        np.add.at(matrix, (source, target), counts)
        for state in range(num_transient):
            matrix[state, state] = 0
            matrix[state] /= matrix[state].sum()
            matrix += np.outer(matrix[:, state], matrix[state])
            matrix[:, state] = 0
        return list(matrix[:, num_transient:] / matrix.sum(axis=1, keepdims=True))

    @F.pandas_udf("array<array<double>>")
    def solve_chains(
        sources: pd.Series, targets: pd.Series, counts: pd.Series
    ) -> pd.Series:
        return pd.Series(map(solve_chain, sources, targets, counts), dtype=object)

    chains = transitions.groupBy(chain_col).agg(
        F.expr("collect_set(state) AS states"),
        F.expr("collect_list(struct(state, next_state, ending, moves)) AS edges"),
    )
    probabilities = solve_chains(
        F.expr("transform(edges, e -> array_position(states, e.state) - 1)"),
        F.expr(
            "transform(edges, e -> nvl(size(states) + e.ending, array_position(states, e.next_state) - 1))"
        ),
        F.col("edges.moves"),
    )
    return (
        chains.withColumn("chances", probabilities)
        .selectExpr(
            chain_col,
            "edges",
            "inline(arrays_zip(states, chances)) AS (state, chances)",
        )
        .selectExpr(
            chain_col,
            "state",
            "aggregate(edges, 0L, (total, e) -> total + if(e.state = state, e.moves, 0)) AS moves",
            "chances",
        )
    )
