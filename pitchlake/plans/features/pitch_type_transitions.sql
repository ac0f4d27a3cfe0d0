SELECT
    a.pitcher AS pitcher_id,
    a.pitch_type_id AS from_type_id,
    b.pitch_type_id AS to_type_id,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY a.pitcher, a.pitch_type_id) AS share
FROM pitches a
JOIN pitches b USING (game_id, at_bat_number, pitcher)
WHERE b.pitch_number = a.pitch_number::BIGINT + 1 AND a.pitch_type_id IS NOT NULL AND b.pitch_type_id IS NOT NULL
GROUP BY 1, 2, 3
