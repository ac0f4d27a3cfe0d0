SELECT player_id, player_name, list_no FROM (${latest_names})
