SELECT
    batter AS batter_id,
    year(game_date)::INT AS season,
    count(*) AS event_count,
    count(*) FILTER (event IN ('single', 'double', 'triple', 'home_run')) AS hits,
    count(*) FILTER (event = 'home_run') AS home_runs,
    count(*) FILTER (event IN ('walk', 'intent_walk')) AS walks,
    count(*) FILTER (event IN ('strikeout', 'strikeout_double_play')) AS strikeouts,
    sum(woba_value) FILTER (is_valued) / nullif(sum(woba_denom) FILTER (is_valued), 0) AS woba
FROM (SELECT *, isfinite(woba_value) AND isfinite(woba_denom) AS is_valued FROM (${labelled_pitches}))
JOIN games USING (game_id)
WHERE play_event_id IS NOT NULL
GROUP BY batter_id, season
