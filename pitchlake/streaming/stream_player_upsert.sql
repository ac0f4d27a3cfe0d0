SELECT
    player_id,
    game_id AS first_game_id,
    entry ->> 'nameFirstLast' AS name,
    try_cast(regexp_extract(entry ->> 'weight', '^ *[+-]?\d+ *$') AS INT) AS weight,
    count(*) OVER (PARTITION BY player_id) AS games_listed
FROM (${roster_entries})
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY game_id) = 1
