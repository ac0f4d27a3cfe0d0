SELECT batter AS batter_id, player_name AS batter_name, list_no AS source_list
FROM (SELECT DISTINCT batter FROM pitches)
LEFT JOIN (${latest_names}) ON player_id = batter
