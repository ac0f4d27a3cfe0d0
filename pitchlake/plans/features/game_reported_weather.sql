SELECT
    game_id,
    data ->> '$.weather.condition' AS condition,
    try_cast(regexp_extract(data ->> '$.weather.temp', '^ *[+-]?\d+ *$') AS INT) AS temp_f,
    data ->> '$.weather.wind' AS wind
FROM games
LEFT JOIN (${valid_documents}) USING (game_id)
