-- The venue of each document that names one.
SELECT
    game_id,
    data -> 'venue' AS venue,
    try_cast(venue ->> 'id' AS BIGINT) AS stadium_id,
    if((venue ->> 'season') SIMILAR TO ' *[+-]?\d+ *', try_cast(venue ->> 'season' AS INT), NULL) AS season_year
FROM (${valid_documents})
WHERE stadium_id IS NOT NULL
