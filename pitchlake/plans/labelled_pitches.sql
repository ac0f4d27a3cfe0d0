-- The pitches with the labels of their type, description and event.
SELECT p.*, t.label AS pitch_type, d.label AS description, e.label AS event
FROM pitches p
LEFT JOIN code_labels t ON t.label_id = p.pitch_type_id
LEFT JOIN code_labels d ON d.label_id = p.play_description_id
LEFT JOIN code_labels e ON e.label_id = p.play_event_id
