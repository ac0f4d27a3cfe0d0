SELECT
    game_id,
    CASE
        WHEN game_date IS NULL THEN 'unknown_game'
        WHEN body IS NULL THEN 'no_document'
        WHEN NOT json_valid(body) THEN 'invalid_json'
        WHEN json_type(data) IS DISTINCT FROM 'OBJECT' THEN 'no_game_data'
        WHEN (data ->> '$.venue.id') IS NULL THEN 'no_venue'
        WHEN (data ->> '$.venue.season') IS NULL THEN 'no_season'
        WHEN coalesce(len(json_keys(data, '$.players')), 0) = 0 THEN 'no_players'
        ELSE 'ok'
    END AS status
FROM game_docs
JOIN (${valid_documents}) USING (game_id)
FULL JOIN games USING (game_id)
