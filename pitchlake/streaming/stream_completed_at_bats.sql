WITH counted AS (
    SELECT
        *,
        min(pitch_number) FILTER (play_event_id IS NOT NULL) OVER (PARTITION BY game_id, at_bat_number) AS pitch_count
    FROM (${labelled_pitches})
    WHERE pitch_number >= 1
)
SELECT
    game_id,
    at_bat_number,
    pitch_count,
    string_agg(coalesce(pitch_type, '?'), '-' ORDER BY pitch_number) AS pitch_types,
    last(event ORDER BY pitch_number) AS event
FROM counted
WHERE pitch_number <= pitch_count
GROUP BY ALL
HAVING count(*) = pitch_count
