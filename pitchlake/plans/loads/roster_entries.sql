-- Each document's roster entries that have an id, the one with the lowest key for an id listed twice.
SELECT game_id, try_cast(e.value ->> 'id' AS BIGINT) AS player_id, e.value AS entry
FROM (${valid_documents}), json_each(data -> 'players') e
WHERE json_type(data, '$.players') = 'OBJECT' AND player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY e.key) = 1
