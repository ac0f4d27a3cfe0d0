WITH at_bats AS (
    FROM pitches QUALIFY row_number() OVER (PARTITION BY game_id, at_bat_number ORDER BY pitch_number DESC) = 1
),
meetings AS (
    SELECT *, least(row_number() OVER (PARTITION BY game_id, pitcher, batter ORDER BY at_bat_number), 3)::INT AS meeting
    FROM at_bats
)
SELECT meeting, count(*) AS plays, avg(woba_value) AS woba
FROM meetings
WHERE isfinite(woba_value) AND woba_denom = 1
GROUP BY meeting
