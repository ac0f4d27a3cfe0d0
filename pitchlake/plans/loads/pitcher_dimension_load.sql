WITH first_rows AS (
    SELECT pitcher_id, nullif(player_name, 'NaN') AS name, nullif(p_throws, 'NaN') AS hand
    FROM (${staged_keys})
    WHERE pitcher_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pitcher_id ORDER BY game_id, at_bat_no, pitch_no, name, hand) = 1
)
SELECT
    coalesce(p.pitcher_id, f.pitcher_id) AS pitcher_id,
    if(p.pitcher_id IS NULL, f.name, p.name) AS name,
    CASE WHEN f.pitcher_id IS NULL THEN p.throws WHEN f.hand = 'R' THEN 0 ELSE 1 END AS throws,
    p.pitcher_id IS NULL AS is_new
FROM pitchers p
FULL JOIN first_rows f ON f.pitcher_id = p.pitcher_id
