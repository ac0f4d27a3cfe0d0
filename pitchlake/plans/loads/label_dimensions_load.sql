WITH staged(kind, label) AS (
    SELECT 'pitch_type', pitch_type FROM raw_pitches
    UNION SELECT 'play_event', events FROM raw_pitches
    UNION SELECT 'play_description', description FROM raw_pitches
    UNION SELECT 'game_type', game_type FROM raw_pitches
)
SELECT kind, label, label_id, false AS is_new FROM code_labels
UNION ALL
SELECT
    kind,
    label,
    (SELECT coalesce(max(label_id), 0) FROM code_labels) + row_number() OVER (ORDER BY kind, label),
    true
FROM (SELECT * FROM staged WHERE label <> 'NaN' EXCEPT SELECT kind, label FROM code_labels)
