WITH dated AS (FROM (${labelled_pitches}) JOIN games USING (game_id)),
matchups AS (SELECT DISTINCT game_id, game_date, pitcher AS pitcher_id, batter AS batter_id FROM dated),
thrown AS (
    SELECT
        m.*,
        pitch_type_id,
        count(*) AS pitcher_pitches,
        avg(release_speed) FILTER (isfinite(release_speed)) AS pitcher_avg_speed
    FROM matchups m
    JOIN dated p ON p.pitcher = m.pitcher_id AND m.game_date - p.game_date BETWEEN 1 AND 30
    WHERE pitch_type_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    t.* EXCLUDE (game_date),
    count(p.batter) AS batter_pitches,
    count(*) FILTER (p.event = 'home_run') AS batter_home_runs
FROM thrown t
LEFT JOIN dated p
    ON p.batter = t.batter_id AND p.pitch_type_id = t.pitch_type_id AND t.game_date - p.game_date BETWEEN 1 AND 30
GROUP BY ALL
