WITH seasons AS (
    SELECT DISTINCT
        stadium_id AS venue_id,
        season_year,
        if(min(season_year) OVER (PARTITION BY stadium_id) < 2020, 1, 2) AS first_load
    FROM (${game_venues})
    SEMI JOIN games USING (game_id)
    WHERE season_year IS NOT NULL
)
SELECT venue_id, season_year, dense_rank() OVER (ORDER BY first_load, venue_id) AS stadium_key, first_load
FROM seasons
