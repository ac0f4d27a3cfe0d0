SELECT
    pitcher AS pitcher_id,
    pitch_type_id,
    count(*) AS pitch_count,
    count(*) / sum(count(*)) OVER (PARTITION BY pitcher) AS usage_share,
    avg(release_speed) FILTER (isfinite(release_speed)) AS avg_speed,
    avg(release_spin_rate) FILTER (isfinite(release_spin_rate)) AS avg_spin,
    avg(sqrt(pfx_x ** 2 + pfx_z ** 2)) FILTER (isfinite(pfx_x) AND isfinite(pfx_z)) AS avg_movement,
    count(*) FILTER (description IN ('swinging_strike', 'swinging_strike_blocked')) AS whiffs
FROM (${labelled_pitches})
WHERE pitch_type_id IS NOT NULL
GROUP BY pitcher, pitch_type_id
