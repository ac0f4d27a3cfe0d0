WITH at_bats AS (
    FROM (${labelled_pitches})
    QUALIFY row_number() OVER (PARTITION BY game_id, at_bat_number ORDER BY pitch_number DESC) = 1
)
SELECT
    game_id,
    slam.at_bat_number AS slam_at_bat,
    row_number() OVER (PARTITION BY game_id, slam.at_bat_number ORDER BY later.at_bat_number)::INT AS batters_after,
    later.at_bat_number,
    later.batter AS batter_id,
    later.pitcher AS pitcher_id,
    later.event,
    later.pitcher = slam.pitcher AS same_pitcher
FROM at_bats slam
JOIN at_bats later USING (game_id, inning_topbot)
WHERE slam.event = 'home_run' AND slam.on_1b IS NOT NULL AND slam.on_2b IS NOT NULL AND slam.on_3b IS NOT NULL
    AND later.at_bat_number > slam.at_bat_number
QUALIFY batters_after <= 2
