WITH venues AS (
    SELECT
        *,
        first_value(try_cast(venue ->> '$.fieldInfo.center' AS INT))
            OVER (PARTITION BY stadium_id, season_year ORDER BY game_id) AS dist_to_c
    FROM (${game_venues})
    WHERE season_year IS NOT NULL
),
counts AS (
    SELECT
        stadium_id, season_year, dist_to_c,
        count(*) AS balls_in_play, count(*) FILTER (event = 'home_run') AS home_runs
    FROM venues
    JOIN (${labelled_pitches}) USING (game_id)
    WHERE pitch_outcome_type = 2
    GROUP BY ALL
)
SELECT
    *,
    home_runs / balls_in_play / nullif(sum(home_runs) OVER season / sum(balls_in_play) OVER season, 0) AS home_run_index
FROM counts
WINDOW season AS (PARTITION BY season_year)
