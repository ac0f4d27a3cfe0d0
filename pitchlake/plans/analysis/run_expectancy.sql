WITH ends AS (
    SELECT game_id, inning, inning_topbot, if(inning_topbot = 1, post_away_score, post_home_score) AS end_score
    FROM pitches
    QUALIFY row_number() OVER (
        PARTITION BY game_id, inning, inning_topbot ORDER BY at_bat_number DESC, pitch_number DESC
    ) = 1
),
starts AS (FROM pitches QUALIFY row_number() OVER (PARTITION BY game_id, at_bat_number ORDER BY pitch_number) = 1)
SELECT
    outs_when_up AS outs,
    (on_1b IS NOT NULL)::INT + 2 * (on_2b IS NOT NULL)::INT + 4 * (on_3b IS NOT NULL)::INT AS bases,
    count(*) AS at_bats,
    avg(end_score - if(inning_topbot = 1, away_score, home_score)) AS mean_runs
FROM starts
JOIN ends USING (game_id, inning, inning_topbot)
WHERE isfinite(end_score)
GROUP BY outs, bases
