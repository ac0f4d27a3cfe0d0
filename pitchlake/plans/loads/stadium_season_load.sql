WITH first_sightings AS (
    SELECT stadium_id, season_year, venue -> 'fieldInfo' AS field
    FROM (${game_venues})
    SEMI JOIN games USING (game_id)
    WHERE season_year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stadium_id, season_year ORDER BY game_id) = 1
)
SELECT
    stadium_id,
    season_year,
    try_cast(field ->> 'capacity' AS INT) AS capacity,
    field ->> 'turfType' AS turf_type,
    field ->> 'roofType' AS roof_type,
    try_cast(field ->> 'leftLine' AS INT) AS dist_to_l,
    try_cast(field ->> if(json_exists(field, '$.leftCenter'), 'leftCenter', 'left') AS INT) AS dist_to_lc,
    try_cast(field ->> 'center' AS INT) AS dist_to_c,
    try_cast(field ->> if(json_exists(field, '$.rightCenter'), 'rightCenter', 'right') AS INT) AS dist_to_rc,
    try_cast(field ->> 'rightLine' AS INT) AS dist_to_r
FROM first_sightings
