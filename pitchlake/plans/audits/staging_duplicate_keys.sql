SELECT
    game_id, at_bat_no AS at_bat_number, pitch_no AS pitch_number,
    sum(copies)::BIGINT AS row_count, count(*) AS versions
FROM (SELECT *, count(*) AS copies FROM (${staged_keys}) GROUP BY ALL)
WHERE game_id IS NOT NULL AND at_bat_no IS NOT NULL AND pitch_no IS NOT NULL
GROUP BY game_id, at_bat_no, pitch_no
HAVING row_count > 1
