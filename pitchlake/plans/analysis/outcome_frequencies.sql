SELECT label AS description, count(*) AS event_count, row_number() OVER (ORDER BY count(*) DESC, label)::INT AS position
FROM pitches
JOIN code_labels ON label_id = play_event_id
GROUP BY label
