"""Player embeddings learned from pitch sequences, analogous to word embeddings learned from sentences.

Each pitch is tokenized by its type, its result, whether it was in the zone and whether it was a hit.
Factorizing the pointwise mutual information (PMI) matrix gives similar embeddings to tokens with similar
contexts (Levy and Goldberg, 2014). A player's profile is the recency-weighted mean embedding of the pitches
thrown or faced. Every distinct token has its own embedding, and counts and embeddings stay distributed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.models.holdout import TRAIN_BEFORE, split_by_date
from pitchlake.operators.eigenvectors import principal_coordinates
from pitchlake.operators.partitioning import prepare_for_skew_join
from pitchlake.operators.recency import exponentially_weighted_means
from pitchlake.operators.split_window import SplitWindow
from pitchlake.plans.baseball import HITS, with_game_date, with_labels
from pitchlake.schemas import AT_BAT_KEY, PITCH_KEY
from pitchlake.sources.dataset import Dataset
from pitchlake.sources.scratch import materialize, materialize_with_metrics
from pitchlake.sources.warehouse import Warehouse

_VECTORS_NAME = "word_vectors"


def tokenize_pitches(dataset: Dataset) -> DataFrame:
    """Return the key, pitcher, batter and token (``word``) of each pitch."""
    labelled = with_labels(
        dataset.pitches,
        dataset.code_labels,
        kind="pitch_type_id",
        result="play_description_id",
        event="play_event_id",
    )
    is_hit = F.col("event").isin(*HITS).eqNullSafe(True)
    token = F.struct(
        "kind",
        "result",
        F.col("zone").between(1, 9).alias("in_zone"),
        is_hit.alias("is_hit"),
    )
    return labelled.select(*PITCH_KEY, "pitcher", "batter", token.alias("word"))


def build_pitch_bigrams(tokens: DataFrame) -> DataFrame:
    """Add the preceding pitch's token as ``previous``, dropping the first pitch of each at-bat."""
    at_bat_window = SplitWindow.fit(tokens, AT_BAT_KEY, ["pitch_number"])
    lagged = at_bat_window.look_back(
        tokens, 1, lambda window: {"previous": F.lag("word").over(window)}
    )
    return lagged.filter("previous IS NOT NULL")


def fit(bigrams: DataFrame, dimensions: int, model_store: Warehouse) -> None:
    """Fit and publish token embeddings: the principal components of the positive PMI matrix.

    Tokens are weighted by frequency, so the mean embedding over all pitches is zero.
    """
    symmetric_pairs = bigrams.selectExpr(
        "stack(2, previous, word, word, previous) AS (row, column)"
    )
    cooccurrences, metrics = materialize_with_metrics(
        symmetric_pairs.groupBy("row", "column").count(), F.expr("sum(count) AS pairs")
    )
    joint_prob = F.col("count") / (metrics["pairs"] or 1)
    sqrt_marginals = prepare_for_skew_join(
        cooccurrences.groupBy("row").agg(F.sqrt(F.sum(joint_prob)).alias("root"))
    )

    sqrt_expected = F.col("root") * F.col("other_root")
    ppmi = F.greatest(F.log(joint_prob / sqrt_expected**2), F.lit(0))
    entries = cooccurrences.join(sqrt_marginals, "row").join(
        sqrt_marginals.toDF("column", "other_root"), "column"
    )
    entries = entries.select(
        "row",
        "column",
        (ppmi * sqrt_expected).alias("value"),
        F.expr("root AS excluded"),
    )

    coordinates = principal_coordinates(materialize(entries), dimensions).join(
        sqrt_marginals, "row"
    )
    embedding_exprs = (
        f"axis_{dim} / root AS profile_{dim}" for dim in range(1, dimensions + 1)
    )
    model_store.replace(
        _VECTORS_NAME, coordinates.selectExpr("row AS word", *embedding_exprs)
    )
    model_store.publish()


def score(
    tokens: DataFrame, games: DataFrame, model_store: Warehouse, decay: float
) -> DataFrame:
    """Compute each player's pre-game profiles, down-weighting history by a factor of ``decay`` per game.

    Out-of-vocabulary tokens get the zero vector, which represents the average pitch.
    """
    embeddings = model_store.read(_VECTORS_NAME)
    embedding_cols = embeddings.columns[1:]
    player_key = ["player_role", "player_id"]
    per_game = (
        tokens.join(embeddings, "word", "left")
        .fillna(0.0, embedding_cols)
        .selectExpr(
            "stack(2, 'batter', batter, 'pitcher', pitcher) AS (player_role, player_id)",
            "game_id",
            *embedding_cols,
        )
        .groupBy(*player_key, "game_id")
        .agg(
            F.expr("count(*) AS pitches"),
            F.lit(1).alias("games"),
            *(F.sum(name).alias(name) for name in embedding_cols),
        )
    )
    per_game, player_window = SplitWindow.fit_stored(
        with_game_date(per_game, games), player_key, ["game_date", "game_id"]
    )
    profiles = exponentially_weighted_means(
        per_game,
        player_window,
        embedding_cols,
        weight="pitches",
        steps="games",
        decay=decay,
    )
    return profiles.select(*player_key, "game_id", "game_date", *embedding_cols).fillna(
        0.0, embedding_cols
    )


def learned_player_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: int = 8,
    decay: float = 0.9,
    train_before: date = TRAIN_BEFORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Return an embedding of prior games per batter or pitcher and game, as features for downstream models.

    The zero vector represents the average player and is also the profile for a player's first game. To avoid
    leakage, a game never contributes to its own profile, and token embeddings are fit on the training period only.
    """
    dataset = Dataset(spark, data_dir)
    tokens = tokenize_pitches(dataset)
    train_bigrams, _ = split_by_date(
        with_game_date(build_pitch_bigrams(tokens), dataset.games), train_before
    )
    model_store = Warehouse(spark, model_dir)
    fit(train_bigrams, dimensions, model_store)
    return score(tokens, dataset.games, model_store.reopened(), decay)
