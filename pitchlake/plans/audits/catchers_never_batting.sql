SELECT fielder_2_1 AS player_id FROM pitches WHERE fielder_2_1 IS NOT NULL
EXCEPT
SELECT batter FROM pitches
