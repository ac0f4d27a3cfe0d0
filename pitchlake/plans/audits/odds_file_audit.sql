WITH parsed AS (
    SELECT file_name, list(text) FILTER (record_no = 0) AS headings, max(record_no) AS records
    FROM (${odds_fields})
    GROUP BY file_name
),
checked AS (
    SELECT *, [
        name FOR name IN ['Home Team Odds', 'Away Team Odds', 'Total at Close', 'Game Date']
        IF NOT list_contains(headings, name)
    ] AS lacking
    FROM parsed
)
SELECT
    file_name,
    CASE
        WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
        WHEN headings IS NULL THEN 'empty'
        WHEN len(lacking) > 0 THEN 'missing_columns'
        ELSE 'ok'
    END AS status,
    if(len(lacking) > 0, array_to_string(lacking, '|'), NULL) AS missing_columns,
    coalesce(records, 0) AS record_count
FROM odds_files
LEFT JOIN checked USING (file_name)
