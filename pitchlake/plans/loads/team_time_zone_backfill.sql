WITH clocks(tz, utc_offset, venue_zone) AS (
    VALUES ('PST', -8, 0), ('PDT', -7, 0), ('MST', -7, 1), ('MDT', -6, 1),
           ('CST', -6, 2), ('CDT', -5, 2), ('EST', -5, 3), ('EDT', -4, 3)
),
hosted AS (
    SELECT home_team_id AS team_id, venue_zone
    FROM games
    JOIN (${valid_documents}) USING (game_id)
    JOIN clocks
        ON tz = (data ->> '$.venue.timeZone.tz') AND utc_offset = try_cast(data ->> '$.venue.timeZone.offset' AS INT)
),
usual AS (
    SELECT team_id, venue_zone
    FROM hosted
    GROUP BY team_id, venue_zone
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY count(*) DESC, venue_zone) = 1
)
SELECT team_id, abbrev, coalesce(nullif(time_zone, 0), venue_zone, 0) AS time_zone
FROM teams
LEFT JOIN usual USING (team_id)
