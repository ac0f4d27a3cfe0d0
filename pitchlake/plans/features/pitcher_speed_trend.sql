WITH outings AS (
    SELECT
        pitcher AS pitcher_id, pitch_type_id, game_id, avg(release_speed) AS avg_speed,
        row_number() OVER (PARTITION BY pitcher, pitch_type_id ORDER BY game_date, game_id) AS game_no
    FROM pitches
    JOIN games USING (game_id)
    WHERE pitch_type_id IS NOT NULL AND isfinite(release_speed)
    GROUP BY pitcher, pitch_type_id, game_id, game_date
),
trends AS (
    SELECT *, count(*) OVER span AS games_used, regr_slope(avg_speed, game_no) OVER span AS slope
    FROM outings
    WINDOW span AS (PARTITION BY pitcher_id, pitch_type_id ORDER BY game_no ROWS 4 PRECEDING)
)
SELECT
    pitcher_id, pitch_type_id, game_id, avg_speed, games_used::INT AS games_used,
    CASE WHEN games_used = 1 THEN NULL WHEN abs(slope) <= 1e-7 THEN 0 ELSE slope END AS speed_slope
FROM trends
