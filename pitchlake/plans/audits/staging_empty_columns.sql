SELECT
    declared.column_name,
    count(*) FILTER (column_value <> 'NaN') AS present_count,
    count(c.column_name) - present_count AS missing_count,
    present_count = 0 AS is_empty
FROM (DESCRIBE raw_pitches) declared
LEFT JOIN (${staged_cells}) c ON c.column_name = declared.column_name
GROUP BY declared.column_name
