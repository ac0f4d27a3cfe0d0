SELECT
    required.column_name,
    count(c.column_name) FILTER (column_value IS NULL) AS null_count,
    count(*) FILTER (column_value = 'NaN') AS nan_count,
    null_count = 0 AND nan_count = 0 AS passed
FROM unnest([
    'game_pk', 'at_bat_number', 'pitch_number', 'pitcher', 'batter', 'inning_topbot', 'outs_when_up',
    'home_score', 'away_score', 'inning', 'balls', 'strikes', 'game_date', 'home_team', 'away_team'
]) AS required(column_name)
LEFT JOIN (${staged_cells}) c ON c.column_name = required.column_name
GROUP BY required.column_name
