"""Test that models beat baselines on held-out seasons, avoid data leakage, and handle edge cases and empty data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from pitchlake.models import imputation, next_pitch, outcomes, profiles, styles
from pitchlake.schemas import PITCH_KEY
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.warehouse import Warehouse
from tests.awkward import build_edge_case_tables
from tests.compare import sql_result
from tests.tables import game, pitch, collect_sorted_tuples, write_tables

_PITCHES_WITH_SPLIT_SQL = "pitches JOIN (SELECT game_id, game_date < '2021-01-01' AS is_training FROM games) USING (game_id)"
_PITCH_KEY_SQL = ", ".join(PITCH_KEY)

# Reference query for each model's examples. Columns are the training flag, the key columns and the label, in order.
EXAMPLE_QUERIES = {
    next_pitch.next_pitch_type_model: f"""
        SELECT is_training, {_PITCH_KEY_SQL}, pitch_type_id FROM {_PITCHES_WITH_SPLIT_SQL} WHERE pitch_type_id IS NOT NULL
    """,
    imputation.pitch_type_imputation: f"""
        SELECT is_training AND pitch_type_id IS NOT NULL AS is_training, {_PITCH_KEY_SQL}, pitch_type_id FROM {_PITCHES_WITH_SPLIT_SQL}
        WHERE isfinite(COLUMNS(['release_speed', 'release_pos_x', 'pfx_x', 'pfx_z']))
    """,
    outcomes.called_strike_model: f"""
        SELECT is_training, {_PITCH_KEY_SQL}, label = 'called_strike' AS is_strike
        FROM {_PITCHES_WITH_SPLIT_SQL} JOIN code_labels ON label_id = play_description_id
        WHERE label IN ('called_strike', 'ball', 'blocked_ball')
            AND isfinite(COLUMNS(['plate_x', 'plate_z', 'sz_top', 'sz_bot']))
    """,
    outcomes.at_bat_outcome_model: f"""
        SELECT is_training, game_id, at_bat_number,
            label IN ('single', 'double', 'triple', 'home_run', 'walk', 'intent_walk', 'hit_by_pitch') IS TRUE
                AS reached_base
        FROM {_PITCHES_WITH_SPLIT_SQL} LEFT JOIN code_labels ON label_id = play_event_id
        QUALIFY pitch_number = max(pitch_number) OVER (PARTITION BY game_id, at_bat_number) AND play_event_id NOTNULL
    """,
    outcomes.home_win_model: f"""
        SELECT is_training, game_id, post_home_score > post_away_score AS home_won FROM {_PITCHES_WITH_SPLIT_SQL}
        QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY at_bat_number DESC, pitch_number DESC) = 1
            AND isfinite(post_home_score) AND post_home_score <> post_away_score
    """,
}


def _backtest(spark, job, data_dir: str) -> tuple[pd.Series, pd.Series, pd.Series]:
    """Run a model, validate its output, and return the training labels, test labels and test predictions."""
    examples = sql_result(
        f"FROM ({EXAMPLE_QUERIES[job]}) ORDER BY ALL", data_dir
    ).to_pandas()
    is_training = examples.pop("is_training")
    scored = job(spark, data_dir).orderBy(*examples.columns).toPandas()
    test_examples = examples[~is_training].reset_index(drop=True)
    pd.testing.assert_frame_equal(scored.iloc[:, :-1], test_examples, check_dtype=False)

    y_train = examples[is_training].iloc[:, -1]
    y_test = scored.iloc[:, -2]
    y_pred = scored.iloc[:, -1]
    is_valid = (
        y_pred.between(0, 1, "neither")
        if y_pred.name == "probability"
        else y_pred.isin(y_train)
    )
    assert is_valid.all()
    return y_train, y_test, y_pred


def _log_loss(y_true: pd.Series, y_prob) -> float:
    return -np.log(np.where(y_true, y_prob, 1 - y_prob)).mean()


def _roc_auc(y_true: pd.Series, y_prob: pd.Series) -> float:
    return (y_prob.rank()[y_true].mean() - (y_true.sum() + 1) / 2) / (~y_true).sum()


def test_next_pitch_model_beats_majority_class_baseline(spark, sample_dir):
    y_train, y_test, y_pred = _backtest(
        spark, next_pitch.next_pitch_type_model, sample_dir
    )
    assert (y_pred == y_test).mean() >= (y_test == y_train.mode()[0]).mean() + 0.05


def test_pitch_type_imputation_meets_accuracy_threshold(spark, sample_dir):
    _, y_test, y_pred = _backtest(spark, imputation.pitch_type_imputation, sample_dir)
    assert (y_pred == y_test)[y_test.notna()].mean() >= 0.9


@pytest.mark.parametrize(
    ("job", "least_area", "loss_ratio"),
    [
        (outcomes.called_strike_model, 0.95, 0.5),
        (outcomes.at_bat_outcome_model, 0.52, 1.01),
        (outcomes.home_win_model, 0.55, 1.02),
    ],
)
def test_holdout_probabilities_meet_auc_and_log_loss_thresholds(
    spark, large_sample_dir, job, least_area, loss_ratio
):
    y_train, y_test, y_prob = _backtest(spark, job, large_sample_dir)
    assert _roc_auc(y_test, y_prob) >= least_area
    assert _log_loss(y_test, y_prob) <= loss_ratio * _log_loss(y_test, y_train.mean())


@pytest.mark.parametrize("job", EXAMPLE_QUERIES)
def test_edge_cases_get_valid_predictions(spark, awkward_dir, job):
    _, y_test, _ = _backtest(spark, job, awkward_dir)
    assert len(y_test)


@pytest.mark.parametrize("job", EXAMPLE_QUERIES)
def test_empty_training_set_yields_default_predictions(spark, awkward_dir, job):
    scored_df = job(spark, awkward_dir, train_before=date(1900, 1, 1))
    assert {row[-1] for row in scored_df.collect()} == (
        {0.5} if "probability" in scored_df.columns else {None}
    )


@pytest.mark.parametrize(
    ("job", "prediction"),
    [
        (next_pitch.next_pitch_type_model, "predicted_type_id"),
        (outcomes.at_bat_outcome_model, "probability"),
        (outcomes.home_win_model, "probability"),
        (profiles.learned_player_profiles, "profile_1"),
    ],
)
def test_predictions_have_no_target_leakage(spark, tmp_path, job, prediction):
    tables = build_edge_case_tables()
    label_ids = {row["label"]: row["label_id"] for row in tables["code_labels"]}
    tables["games"].append(game(5000, "2021-01-15"))

    def predict_with_outcome(pitch_type: str, event: str, home_score: float) -> list:
        outcome = {
            "pitch_type_id": label_ids[pitch_type],
            "play_event_id": label_ids[event],
            "post_home_score": home_score,
        }
        pitches = [*tables["pitches"], pitch(5000, 1, 1, post_away_score=1, **outcome)]
        scored_df = job(
            spark, write_tables(tmp_path / event, **{**tables, "pitches": pitches})
        )
        return [
            value
            for (value,) in collect_sorted_tuples(
                scored_df.filter("game_id = 5000"), prediction
            )
        ]

    baseline = predict_with_outcome("FF", "home_run", 9.0)
    assert baseline and baseline == pytest.approx(
        predict_with_outcome("CU", "strikeout", 0.0), abs=1e-9
    )


def test_saved_model_scores_new_rows_without_refitting(spark, sample_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    expected_df = outcomes.called_strike_model(spark, sample_dir, model_dir=model_dir)
    test_df = outcomes.build_taken_pitch_features(Dataset(spark, sample_dir)).filter(
        "game_date >= '2021-01-01'"
    )
    model_store = Warehouse(spark, model_dir)
    assert collect_sorted_tuples(
        outcomes.CALLED_STRIKE_MODEL.score(test_df, model_store), *expected_df.columns
    ) == collect_sorted_tuples(expected_df)
    with pytest.raises(ValueError, match="other features"):
        replace(outcomes.CALLED_STRIKE_MODEL, features={"balls": "balls"}).score(
            test_df, model_store
        )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_five_style_clusters_explain_at_least_half_of_variance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    clusters = (
        styles.pitcher_style_clusters(spark, data_dir).orderBy("pitcher_id").toPandas()
    )
    means_sql = """
        SELECT pitcher, count(*), avg(release_speed), avg(pfx_x), avg(pfx_z) FROM pitches
        WHERE isfinite(COLUMNS(['release_speed', 'pfx_x', 'pfx_z'])) GROUP BY 1 ORDER BY 1
    """
    np.testing.assert_allclose(
        clusters.drop(columns="style"),
        sql_result(means_sql, data_dir).to_pandas(),
        atol=1e-9,
    )

    features = clusters[["avg_speed", "avg_run", "avg_rise"]]
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(clusters["style"]).transform("mean")
    assert set(clusters["style"]) == set(range(5))
    assert (residuals**2).to_numpy().mean() <= 0.5


def test_identical_pitchers_get_same_cluster(spark, tmp_path):
    pitches = [
        pitch(1, i, 1, pitcher=i, release_speed=90.1, pfx_x=0.1, pfx_z=0.7)
        for i in range(3)
    ]
    assert (
        collect_sorted_tuples(
            styles.pitcher_style_clusters(
                spark, write_tables(tmp_path, pitches=pitches)
            ),
            "style",
        )
        == [(0,)] * 3
    )


def test_profiles_predict_fastball_rate_in_holdout_seasons(spark, sample_dir):
    fastball_rate_sql = f"""
        SELECT pitcher AS player_id, game_id, is_training, avg((label = 'FF')::INT) AS fastballs
        FROM {_PITCHES_WITH_SPLIT_SQL} JOIN code_labels ON label_id = pitch_type_id GROUP BY ALL HAVING count(*) >= 10
    """
    player_profiles = profiles.learned_player_profiles(spark, sample_dir).toPandas()
    appearances_sql = (
        "SELECT count(DISTINCT (game_id, pitcher)) + count(DISTINCT (game_id, batter)) AS n FROM "
        + _PITCHES_WITH_SPLIT_SQL
    )
    assert (
        len(player_profiles) == sql_result(appearances_sql, sample_dir)["n"][0].as_py()
    )

    outings = player_profiles[player_profiles.player_role == "pitcher"].merge(
        sql_result(fastball_rate_sql, sample_dir).to_pandas()
    )
    features = outings.filter(like="profile_").assign(constant=1.0).to_numpy()
    is_training = outings.is_training.to_numpy()
    weights = np.linalg.lstsq(features[is_training], outings.fastballs[is_training])[0]
    errors = outings.fastballs[~is_training] - features[~is_training] @ weights
    assert (errors**2).mean() <= 0.7 * outings.fastballs[~is_training].var()


def test_word_vectors_are_distinct_for_large_vocabulary(spark):
    rng = np.random.default_rng(0)
    previous_words = rng.integers(1500, size=60_000)
    next_words = 2 * rng.integers(750, size=len(previous_words)) + previous_words % 2
    model_store = Warehouse(spark)
    profiles.fit(
        spark.createDataFrame(
            pd.DataFrame({"previous": previous_words, "word": next_words})
        ),
        3,
        model_store,
    )

    vectors = model_store.read("word_vectors").toPandas().set_index("word")
    assert len(vectors.drop_duplicates()) == 1500
    # Even and odd word IDs never co-occur, so parity is the only signal in the data.
    assert abs(np.corrcoef(vectors.profile_1, vectors.index % 2)[0, 1]) > 0.99
