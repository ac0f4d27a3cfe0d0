"""Test game document parsing against the standard library's JSON parser, using synthetic and malformed documents."""

from __future__ import annotations

import json

from pitchlake.sources import documents
from tests.tables import collect_sorted_tuples

_VALID_JSON = json.dumps(
    {
        "gameData": {
            "players": {"b": {"id": 1, "batSide": {"code": "R"}}, "a": {"id": 2}},
            "weather": {"condition": 'Dry, "hot"\n'},
        },
        "plays": [1.5, True, None],
    }
)


def _compute_expected_result(body: str) -> tuple[bool, str | None]:
    try:
        document = json.loads(body)
    except ValueError:
        return False, None
    return True, document.get("gameData", {}).get("weather", {}).get("condition")


def test_document_validation_matches_strict_json_parser(spark):
    offsets = range(len(_VALID_JSON) + 1)
    truncated = {_VALID_JSON[:offset] for offset in offsets} | {
        _VALID_JSON[offset:] for offset in offsets
    }
    mutated = {
        _VALID_JSON[:offset] + inserted_char + _VALID_JSON[offset + delete_count :]
        for offset in offsets
        for delete_count in (0, 1)
        for inserted_char in ("", *'{}[],:"\\x0 \n')
    }
    suffixes = (',"k":1', ',"liveData":{}', ',"_document":{}', ',"_end":1}', " {}")
    bodies = sorted(truncated | mutated | {_VALID_JSON + suffix for suffix in suffixes})
    docs_df = spark.createDataFrame(enumerate(bodies), "game_id bigint, body string")
    parsed_df = documents.parse_rosters(docs_df, documents.PLAYER, documents.WEATHER)
    actual = collect_sorted_tuples(
        parsed_df, "game_id", "is_json", "game_data.weather.condition"
    )
    assert [
        bodies[game_id]
        for game_id, *result in actual
        if tuple(result) != _compute_expected_result(bodies[game_id])
    ] == []


def test_explode_rosters_skips_malformed_entries_and_deduplicates_by_lowest_key(spark):
    roster = {
        "b": {"id": 1, "weight": 180},
        "x": "injured",
        "a": {"id": 1, "weight": 190},
        "y": {},
        "z": {"id": 2},
    }
    docs_df = spark.createDataFrame(
        [(json.dumps({"gameData": {"players": roster}}),)], "body string"
    )
    entries_df = documents.explode_rosters(
        documents.parse_rosters(docs_df, documents.PLAYER).select("game_data.players")
    )
    assert collect_sorted_tuples(entries_df, "player_id", "player.weight") == [
        (1, "190"),
        (2, None),
    ]
