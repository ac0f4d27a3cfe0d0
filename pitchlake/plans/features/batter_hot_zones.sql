WITH appearances AS (
    SELECT batter, game_id, row_number() OVER (PARTITION BY batter ORDER BY game_date, game_id) AS game_no
    FROM (SELECT DISTINCT batter, game_id, game_date FROM pitches JOIN games USING (game_id))
)
SELECT
    a.batter AS batter_id,
    a.game_id,
    p.zone,
    count(*) AS pitch_count,
    count(*) FILTER (pitch_outcome_type = 2) AS balls_in_play,
    count(*) FILTER (pitch_outcome_type = 2 AND event IN ('single', 'double', 'triple', 'home_run')) AS hits,
    hits / nullif(balls_in_play, 0) AS hit_rate
FROM appearances a
JOIN appearances earlier ON earlier.batter = a.batter AND a.game_no - earlier.game_no BETWEEN 1 AND 5
JOIN (${labelled_pitches}) p ON p.batter = earlier.batter AND p.game_id = earlier.game_id
WHERE p.zone IS NOT NULL
GROUP BY 1, 2, 3
