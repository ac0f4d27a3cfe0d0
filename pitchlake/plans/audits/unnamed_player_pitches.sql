WITH typed AS (SELECT * FROM pitches WHERE pitch_type_id IS NOT NULL)
SELECT game_id, at_bat_number, pitch_number, 'pitcher' AS player_role, pitcher AS player_id
FROM typed
WHERE pitcher IN (SELECT pitcher_id FROM pitchers WHERE name IS NULL)
UNION ALL
SELECT game_id, at_bat_number, pitch_number, 'batter', batter
FROM typed
WHERE batter IN (SELECT batter_id FROM (${batter_dimension_load}) WHERE batter_name IS NULL)
