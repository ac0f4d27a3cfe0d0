"""Per-pitcher Markov chains over the ball-strike count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators.markov import absorption_probabilities
from pitchlake.operators.split_window import SplitWindow
from pitchlake.plans.baseball import STRIKEOUTS, WALKS, with_labels
from pitchlake.schemas import AT_BAT_KEY
from pitchlake.sources.dataset import Dataset

_ABSORBING_STATES = ("strikeout", "walk", "other")


def count_transitions(pitches: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Count each pitcher's transitions from one ball-strike count to another or to an absorbing state.

    The entire at-bat is attributed to the pitcher who finished it.
    """
    # Bitwise NOT reverses the sort order of the pitch numbers and, unlike negation, cannot overflow.
    states = pitches.selectExpr(
        *AT_BAT_KEY,
        "~pitch_number AS latest_first",
        "struct(balls, strikes) AS state",
        "pitcher",
        "play_event_id",
    )
    window = SplitWindow.fit(states, AT_BAT_KEY, ["latest_first"])
    transitions = window.look_back(
        states,
        1,
        lambda reverse_window: {"next_state": F.lag("state").over(reverse_window)},
    )
    is_last_pitch = F.isnull("next_state")
    # Only the last pitch contributes to this total, which propagates its pitcher id to the rest of the at-bat.
    attributed_transitions = window.totals(
        transitions, through={"pitcher": F.when(is_last_pitch, F.col("pitcher"))}
    )

    event = F.col("event")
    absorbing_state = (
        F.when(event.isin(*STRIKEOUTS), 0).when(event.isin(*WALKS), 1).otherwise(2)
    )
    return (
        with_labels(attributed_transitions, code_labels, event="play_event_id")
        .groupBy(
            "pitcher",
            "state",
            "next_state",
            F.when(is_last_pitch, absorbing_state).alias("ending"),
        )
        .agg(F.expr("count(*) AS moves"))
    )


def count_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of a strikeout, walk or other at-bat outcome for each pitcher and count.

    The Markov chain uses every pitch, so estimates for rare counts are more stable than the raw outcome
    frequencies of the at-bats that reached them.
    """
    data = Dataset(spark, data_dir)
    probabilities = absorption_probabilities(
        count_transitions(data.pitches, data.code_labels),
        "pitcher",
        len(_ABSORBING_STATES),
    )
    return probabilities.selectExpr(
        "pitcher AS pitcher_id",
        "state.*",
        "moves AS pitch_count",
        *(
            f"chances[{index}] AS p_{outcome}"
            for index, outcome in enumerate(_ABSORBING_STATES)
        ),
    )
