SELECT
    game_id,
    at_bat_number,
    count(*) AS pitch_count,
    min(pitch_number) AS first_pitch,
    max(pitch_number) AS last_pitch,
    list(pitch_number ORDER BY pitch_number) <> generate_series(1, count(*)) AS has_gap,
    last(play_event_id ORDER BY pitch_number) IS NULL AS lacks_event
FROM pitches
GROUP BY game_id, at_bat_number
HAVING has_gap OR lacks_event
