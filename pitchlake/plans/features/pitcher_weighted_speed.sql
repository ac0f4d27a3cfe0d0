WITH typed AS (FROM pitches WHERE pitch_type_id IS NOT NULL),
measured AS (
    SELECT
        pitcher AS pitcher_id, release_speed,
        row_number() OVER (PARTITION BY pitcher ORDER BY game_id, at_bat_number, pitch_number) AS pitch_no
    FROM typed
    WHERE isfinite(release_speed)
)
SELECT
    a.pitcher_id,
    game_id,
    at_bat_number,
    sum(0.98 ** (prior_pitches - pitch_no) * release_speed) / sum(0.98 ** (prior_pitches - pitch_no)) AS weighted_speed
FROM (${pitcher_running_speed}) a
LEFT JOIN measured m ON m.pitcher_id = a.pitcher_id AND pitch_no <= prior_pitches
GROUP BY ALL
