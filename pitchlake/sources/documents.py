"""Parse the JSON document that the game feed delivers for each game.

Jobs declare only the sections of ``gameData`` that they need, and the parser skips the rest. Every leaf field
is read as a string and cast later, because the feed quotes some numbers and because one malformed value must
not invalidate the rest of its document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.text import parse_integer_sql

START_TIME = "datetime struct<dateTime string>"
WEATHER = "weather struct<condition string, temp string, wind string>"
# fieldInfo is a map, so that a missing key can be distinguished from a null value.
VENUE = """
    venue struct<
        id string, season string, name string, active string,
        timeZone struct<offset string, tz string>,
        location struct<
            address1 string, city string, state string, stateAbbrev string, postalCode string, country string,
            defaultCoordinates struct<latitude string, longitude string>, elevation string, azimuthAngle string
        >,
        fieldInfo map<string, string>
    >
"""
PLAYER = """
    id string, nameFirstLast string, birthDate string, birthCity string, birthCountry string,
    height string, weight string, mlbDebutDate string, lastPlayedDate string, active string,
    primaryPosition struct<code string>, batSide struct<code string>, pitchHand struct<description string>,
    strikeZoneTop string, strikeZoneBottom string
"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}


def parse_documents(docs: DataFrame, *sections: str) -> DataFrame:
    """Add ``is_json`` and ``game_data``, a struct of the given sections, to rows with a JSON ``body``.

    ``game_data`` is null unless the entire body is valid JSON with a ``gameData`` object. Truncated documents
    produce no partial results.
    """
    document_schema = f"_document struct<gameData struct<{', '.join(sections)}>>"
    # Wrapping the expression in a generator parses the body once, however many downstream filters use its fields.
    parsed = docs.select(
        "*", F.inline(F.array(_parse_with_end_marker(document_schema)))
    )
    # A corrupt record has either invalid syntax or a schema mismatch. Only these are reparsed to find out which.
    is_json = F.when(F.isnull("_misfit"), F.col("_end")).otherwise(
        _end_marker_if_valid()
    ) == F.xxhash64("body")
    # Text such as {},"more":1 parses inside the wrapper, but adds a third key to it.
    is_json &= F.size(F.json_object_keys(_body_with_end_marker())) == 2
    return parsed.withColumn("is_json", is_json.eqNullSafe(True)).selectExpr(
        *docs.columns, "is_json", "if(is_json, _document.gameData, NULL) AS game_data"
    )


def game_data(docs: DataFrame, *sections: str) -> DataFrame:
    """Return ``game_id`` and one column per section, null if the document is invalid or the section is missing."""
    return parse_documents(docs, *sections).select("game_id", "game_data.*")


def parse_rosters(docs: DataFrame, player_schema: str, *sections: str) -> DataFrame:
    """Run :func:`parse_documents` with an extra ``players`` section, a map whose values follow ``player_schema``."""
    parsed = parse_documents(
        docs, f"players map<string, struct<{player_schema}>>", *sections
    )
    # A single non-object entry makes Spark return null for the whole map, so fall back to parsing each entry.
    raw_entries = F.from_json(
        F.get_json_object("body", "$.gameData.players"), "map<string, string>"
    )
    fallback_players = F.transform_values(
        raw_entries, lambda _, entry: F.from_json(entry, player_schema)
    )
    players = F.coalesce("game_data.players", fallback_players)
    return parsed.withColumn(
        "game_data", F.col("game_data").withField("players", players)
    )


def explode_rosters(rosters: DataFrame) -> DataFrame:
    """Explode the ``players`` column into one row per ``player_id``, with its entry as ``player``.

    Entries without an id are dropped, and the rest are deduplicated by id, keeping the lowest map key. Both
    steps run within each document's row, so no shuffle is needed.
    """
    other_columns = [name for name in rosters.columns if name != "players"]
    keyed_entry_sql = f"e -> struct({parse_integer_sql('e.value.id', 'bigint')} AS player_id, e.key AS key, e.value AS player)"
    is_first_sql = "(e, i) -> e.player_id IS NOT NULL AND NOT e.player_id <=> get(entries, i - 1).player_id"
    return (
        rosters.selectExpr(
            *other_columns,
            f"sort_array(transform(map_entries(players), {keyed_entry_sql})) AS entries",
        )
        .selectExpr(*other_columns, f"inline(filter(entries, {is_first_sql}))")
        .drop("key")
    )


def _body_with_end_marker() -> Column:
    """Wrap the body with an unforgeable end marker to verify a full parse, as Spark stops after the first JSON value."""
    return F.concat(
        F.lit('{"_document":'),
        "body",
        F.lit(',"_end":'),
        F.xxhash64("body").cast("string"),
        F.lit("}"),
    )


def _parse_with_end_marker(*fields: str) -> Column:
    return F.from_json(
        _body_with_end_marker(),
        ", ".join([*fields, "_end bigint", "_misfit string"]),
        _STRICT_JSON_OPTIONS,
    )


def _end_marker_if_valid() -> Column:
    return F.transform(
        F.array(_parse_with_end_marker()),
        lambda parsed: F.when(parsed["_misfit"].isNull(), parsed["_end"]),
    )[0]
