WITH legs AS (
    SELECT
        s.*, radians(lat) AS y, radians(long) AS x,
        lag(radians(lat)) OVER history AS from_y, lag(radians(long)) OVER history AS from_x
    FROM (${team_sides}) s
    LEFT JOIN teams host ON host.team_id = s.home_team_id
    LEFT JOIN ballparks park ON park.abbrev = host.abbrev AND isfinite(lat) AND isfinite(long)
    WINDOW history AS (PARTITION BY s.team_id ORDER BY game_date, game_id, is_home DESC)
),
trips AS (
    SELECT
        *,
        sin((y - from_y) / 2) ** 2 + cos(y) * cos(from_y) * sin((x - from_x) / 2) ** 2 AS haversine,
        2 * 3958.8 * asin(sqrt(if(haversine > 1, 1, haversine))) AS miles
    FROM legs
)
SELECT game_id, team_id, is_home, miles, coalesce(sum(miles) OVER season, 0) AS season_miles
FROM trips
WINDOW season AS (PARTITION BY team_id, year(game_date) ORDER BY game_date, game_id, is_home DESC)
