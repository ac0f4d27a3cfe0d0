WITH first_sightings AS (
    SELECT *, regexp_extract(replace(entry ->> 'height', ' ', ''), '^(\d+)\\*''(\d+)"?$', ['feet', 'inches']) AS tall
    FROM (${roster_entries})
    SEMI JOIN games USING (game_id)
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY game_id) = 1
)
SELECT
    player_id,
    entry ->> 'nameFirstLast' AS name,
    try_cast(regexp_extract(entry ->> 'birthDate', '^\d{4}-\d\d-\d\d$') AS DATE) AS birthdate,
    try_cast(tall.feet AS INT) * 12 + try_cast(tall.inches AS INT) AS height,
    try_cast(regexp_extract(entry ->> 'weight', '^ *[+-]?\d+ *$') AS INT) AS weight,
    entry ->> 'birthCountry' AS birth_country,
    entry ->> 'birthCity' AS birth_city,
    try_cast(regexp_extract(entry ->> '$.primaryPosition.code', '^ *[+-]?\d+ *$') AS INT) AS position,
    try_cast(regexp_extract(entry ->> 'mlbDebutDate', '^\d{4}-\d\d-\d\d$') AS DATE) AS debut,
    try_cast(regexp_extract(entry ->> 'lastPlayedDate', '^\d{4}-\d\d-\d\d$') AS DATE) AS last_played,
    CASE entry ->> 'active' WHEN 'true' THEN true WHEN 'false' THEN false END AS active,
    CASE entry ->> '$.batSide.code' WHEN 'R' THEN 0 WHEN 'L' THEN 1 ELSE 2 END AS bats,
    CASE entry ->> '$.pitchHand.description' WHEN 'Right' THEN 0 WHEN 'Left' THEN 1 ELSE 2 END AS throws,
    try_cast(nullif(entry ->> 'strikeZoneTop', 'NaN') AS DOUBLE) AS sz_top,
    try_cast(nullif(entry ->> 'strikeZoneBottom', 'NaN') AS DOUBLE) AS sz_bot
FROM first_sightings
