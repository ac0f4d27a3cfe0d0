SELECT player_id, player_name FROM player_names WHERE list_no = (SELECT max(list_no) FROM player_names)
