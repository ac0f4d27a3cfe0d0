SELECT
    game_id,
    at_bat_number,
    last(pitcher ORDER BY pitch_number) AS pitcher_id,
    last(batter ORDER BY pitch_number) AS batter_id,
    count(*) AS pitch_count,
    string_agg(coalesce(pitch_type, '?'), '-' ORDER BY pitch_number) AS pitch_types,
    string_agg(
        CASE pitch_outcome_type WHEN 0 THEN 'B' WHEN 1 THEN 'S' WHEN 2 THEN 'X' ELSE '?' END, '' ORDER BY pitch_number
    ) AS results,
    last(event ORDER BY pitch_number) AS event
FROM (${labelled_pitches})
GROUP BY game_id, at_bat_number
