SELECT
    (5 * floor(temp / 5))::BIGINT AS temp_band,
    count(*) AS balls_in_play,
    count(*) FILTER (event = 'home_run') AS home_runs,
    home_runs / balls_in_play AS home_run_rate
FROM (${labelled_pitches})
JOIN (${game_weather}) USING (game_id)
WHERE pitch_outcome_type = 2 AND isfinite(temp)
GROUP BY temp_band
