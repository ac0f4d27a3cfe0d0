-- The staged rows, with their ids and day typed where those can be read.
SELECT
    *,
    if(game_pk SIMILAR TO ' *[+-]?\d+ *', try_cast(game_pk AS BIGINT), NULL) AS game_id,
    if(at_bat_number SIMILAR TO ' *[+-]?\d+ *', try_cast(at_bat_number AS INT), NULL) AS at_bat_no,
    if(pitch_number SIMILAR TO ' *[+-]?\d+ *', try_cast(pitch_number AS INT), NULL) AS pitch_no,
    if(pitcher SIMILAR TO ' *[+-]?\d+ *', try_cast(pitcher AS BIGINT), NULL) AS pitcher_id,
    if(game_date SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(game_date AS DATE), NULL) AS game_day
FROM raw_pitches
