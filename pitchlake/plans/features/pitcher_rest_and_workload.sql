WITH outings AS (
    SELECT pitcher AS pitcher_id, game_id, game_date, count(*) AS pitch_count
    FROM pitches
    JOIN games USING (game_id)
    GROUP BY ALL
)
SELECT
    *,
    ifnull(date_diff('day', lag(game_date) OVER career, game_date), 999)::INT AS days_rest,
    (
        SELECT coalesce(sum(pitch_count), 0)::BIGINT FROM outings earlier
        WHERE earlier.pitcher_id = o.pitcher_id AND o.game_date - earlier.game_date BETWEEN 1 AND 7
    ) AS pitches_prior_week
FROM outings o
WINDOW career AS (PARTITION BY pitcher_id ORDER BY game_date, game_id)
