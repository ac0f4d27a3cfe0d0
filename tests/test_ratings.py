"""Test ratings and ball-strike count Markov chains against dense reference solutions of the same equations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from pitchlake.models.counts import count_outcome_probabilities
from pitchlake.models.ratings import batter_pitcher_ratings, team_strength_ratings
from pitchlake.operators.pairwise import NotConvergedError, PairLoss, fit_ratings
from tests.compare import sql_rows
from tests.tables import game, pitch, collect_sorted_tuples, write_tables

_GAME_RESULTS_SQL = """
    SELECT if(home > away, home_team_id, away_team_id), if(home > away, away_team_id, home_team_id)
    FROM games JOIN (
        SELECT DISTINCT ON (game_id) game_id, post_home_score AS home, post_away_score AS away
        FROM pitches ORDER BY at_bat_number DESC, pitch_number DESC
    ) USING (game_id)
    WHERE isfinite(home) AND home <> away AND home_team_id <> away_team_id
"""
_TRANSITIONS_SQL = """
    SELECT
        first_value(pitcher) OVER backwards,
        [balls, strikes],
        lag([balls, strikes]) OVER backwards,
        CASE WHEN label LIKE 'strikeout%' THEN 0 WHEN label IN ('walk', 'intent_walk') THEN 1 ELSE 2 END
    FROM pitches LEFT JOIN code_labels ON label_id = play_event_id
    WINDOW backwards AS (PARTITION BY game_id, at_bat_number ORDER BY pitch_number DESC)
"""


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory) -> str:
    """Write a dataset with an undefeated team, a chain of teams that each beat the next, and a disconnected pair."""
    matchups = (
        [(1, 2)] * 3000
        + [(team, team + 1) for team in range(2, 9)] * 40
        + [(50, 51), (51, 50), (50, 51)]
    )
    return write_tables(
        tmp_path_factory.mktemp("lopsided"),
        games=[
            game(game_id, "2021-04-01", *teams)
            for game_id, teams in enumerate(matchups)
        ],
        pitches=[
            pitch(game_id, 1, 1, post_home_score=1.0, post_away_score=0)
            for game_id in range(len(matchups))
        ],
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "lopsided_dir"])
def test_team_strengths_match_newtons_method(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    results = sql_rows(_GAME_RESULTS_SQL, data_dir)
    teams = sorted({team for pair in results for team in pair})
    design = np.array(
        [
            [(team == winner) - (team == loser) for team in teams]
            for winner, loser in results
        ]
    )
    ratings = np.zeros(len(teams))
    for _ in range(200):
        loser_win_prob = 1 / (1 + np.exp(design @ ratings))
        hessian = design.T * (loser_win_prob * (1 - loser_win_prob)) @ design + np.eye(
            len(teams)
        )
        ratings -= 0.5 * np.linalg.solve(hessian, ratings - design.T @ loser_win_prob)

    actual = collect_sorted_tuples(team_strength_ratings(spark, data_dir))
    assert [row[:3] for row in actual] == list(
        zip(teams, (design > 0).sum(axis=0), (design < 0).sum(axis=0))
    )
    assert [row[3] for row in actual] == pytest.approx(np.exp(ratings), rel=1e-7)


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_player_ratings_match_normal_equations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    plays_sql = "SELECT batter, pitcher, woba_value FROM pitches WHERE isfinite(woba_value) AND woba_denom = 1"
    batters, pitchers, woba_values = map(np.array, zip(*sql_rows(plays_sql, data_dir)))
    ids_by_role = {"batter": batters, "pitcher": pitchers}
    players = [
        (role, player) for role, ids in ids_by_role.items() for player in np.unique(ids)
    ]
    design = np.array(
        [ids_by_role[role] == player for role, player in players], dtype=float
    )
    effects = np.linalg.solve(
        design @ design.T + 50 * np.eye(len(players)),
        design @ (woba_values - woba_values.mean()),
    )

    actual = collect_sorted_tuples(batter_pitcher_ratings(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*player, count) for player, count in zip(players, design.sum(axis=1))
    ]
    assert [row[3] for row in actual] == pytest.approx(
        woba_values.mean() + effects, abs=1e-8
    )


def test_fit_ratings_raises_when_not_converged(spark):
    pairs_df = spark.range(20).selectExpr("id AS a", "id + 1 AS b")
    with pytest.raises(NotConvergedError):
        fit_ratings(
            pairs_df,
            PairLoss(slope="margin - 1", curvature="1"),
            penalty=0.01,
            max_iterations=2,
        )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_count_probabilities_match_markov_chain_iteration(
    spark, request, split_small_keys, folder
):
    data_dir = request.getfixturevalue(folder)
    transitions = Counter(
        ((pitcher, *count), (pitcher, *next_count) if next_count else outcome)
        for pitcher, count, next_count, outcome in sql_rows(_TRANSITIONS_SQL, data_dir)
    )
    state_totals = Counter(state for state, _ in transitions.elements())
    absorbing_probs = dict(enumerate(np.eye(3)))
    probs = dict.fromkeys(state_totals, np.zeros(3))
    for _ in range(200):
        previous_probs, probs = {**probs, **absorbing_probs}, dict.fromkeys(
            state_totals, np.zeros(3)
        )
        for (state, next_state), count in transitions.items():
            probs[state] = probs[state] + previous_probs[next_state] * (
                count / state_totals[state]
            )

    actual = collect_sorted_tuples(count_outcome_probabilities(spark, data_dir))
    assert [row[:4] for row in actual] == sorted(
        (*state, count) for state, count in state_totals.items()
    )
    np.testing.assert_allclose(
        [row[4:] for row in actual], [probs[row[:3]] for row in actual], rtol=1e-8
    )
