SELECT column_name, coalesce(c.column_value, 'NaN') AS column_value, count(*) AS row_count
FROM (${staged_cells}) c
WHERE column_name IN (
    'game_type', 'p_throws', 'stand', 'type', 'bb_type', 'umpire', 'inning_topbot',
    'if_fielding_alignment', 'of_fielding_alignment', 'game_date'
)
GROUP BY 1, 2
