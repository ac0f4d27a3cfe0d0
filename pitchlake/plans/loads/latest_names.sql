-- Each player's row in the latest list that holds them, the lowest name if it holds them twice.
SELECT player_id, player_name, list_no
FROM player_names
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY list_no DESC, player_name NULLS LAST) = 1
