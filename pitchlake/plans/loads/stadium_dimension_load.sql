SELECT
    stadium_id,
    venue ->> 'name' AS name,
    venue ->> '$.location.address1' AS address,
    venue ->> '$.location.city' AS city,
    venue ->> '$.location.state' AS state,
    venue ->> '$.location.stateAbbrev' AS state_abbrev,
    venue ->> '$.location.postalCode' AS postal_code,
    venue ->> '$.location.country' AS country,
    try_cast(nullif(venue ->> '$.location.defaultCoordinates.latitude', 'NaN') AS DOUBLE) AS latitude,
    try_cast(nullif(venue ->> '$.location.defaultCoordinates.longitude', 'NaN') AS DOUBLE) AS longitude,
    try_cast(nullif(venue ->> '$.location.azimuthAngle', 'NaN') AS DOUBLE) AS azimuth,
    try_cast(nullif(venue ->> '$.location.elevation', 'NaN') AS DOUBLE) AS elevation,
    try_cast(regexp_extract(venue ->> '$.timeZone.offset', '^ *[+-]?\d+ *$') AS INT) AS tz_offset,
    venue ->> '$.timeZone.tz' AS tz,
    CASE venue ->> 'active' WHEN 'true' THEN true WHEN 'false' THEN false END AS active
FROM (${game_venues})
SEMI JOIN games USING (game_id)
QUALIFY row_number() OVER (PARTITION BY stadium_id ORDER BY game_id) = 1
