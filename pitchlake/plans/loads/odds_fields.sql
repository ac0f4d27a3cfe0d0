-- Every field of the odds files, with the place of its record in the file and its own in the record.
-- A comma or line feed separates if it has an even number of quotes before it.
WITH pieces AS (
    SELECT file_name, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (
        SELECT file_name, regexp_extract_all(ltrim(content, chr(65279)) || chr(10), '[^,\n]*[,\n]') AS parts
        FROM odds_files
        WHERE ends_with(file_name, '.csv')
    )
),
marked AS (
    SELECT *, sum(len(piece) - len(replace(piece, '"', ''))) OVER in_file % 2 = 0 AS ends_field
    FROM pieces
    WINDOW in_file AS (PARTITION BY file_name ORDER BY piece_no)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (ends_field) OVER earlier AS field_id,
        count(*) FILTER (ends_field AND ends_with(piece, chr(10))) OVER earlier AS line_no
    FROM marked
    WINDOW earlier AS (PARTITION BY file_name ORDER BY piece_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
fields AS (
    SELECT
        file_name, line_no, field_id,
        regexp_replace(string_agg(piece, '' ORDER BY piece_no), '(,|\r?\n)$', '') AS raw
    FROM numbered
    GROUP BY file_name, line_no, field_id
    QUALIFY raw <> '' OR count(*) OVER (PARTITION BY file_name, line_no) > 1
)
SELECT
    file_name,
    dense_rank() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS record_no,
    row_number() OVER (PARTITION BY file_name, line_no ORDER BY field_id) AS field_no,
    if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw) AS text
FROM fields
