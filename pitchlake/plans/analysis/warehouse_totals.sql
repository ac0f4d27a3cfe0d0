SELECT
    count(*) AS pitch_count,
    count(pitch_type_id) AS typed_pitches,
    count(DISTINCT (game_id, at_bat_number)) AS at_bats,
    count(DISTINCT release_spin_rate) FILTER (isfinite(release_spin_rate)) AS spin_rates,
    (SELECT count(DISTINCT pitcher) FROM raw_pitches) AS staged_pitchers,
    (SELECT count(*) FROM (SELECT DISTINCT game_pk, at_bat_number FROM raw_pitches)) AS staged_at_bats
FROM pitches
