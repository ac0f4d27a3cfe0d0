-- NaN is found by its text, because DuckDB concludes from Parquet's min and max that isnan is never true.
WITH repaired AS (
    SELECT * EXCLUDE (spin_dir, game_type_id) REPLACE (
        if(release_spin_rate::VARCHAR LIKE '%nan', NULL, release_spin_rate) AS release_spin_rate,
        if(release_extension::VARCHAR LIKE '%nan', NULL, release_extension) AS release_extension,
        if(spin_axis::VARCHAR LIKE '%nan', NULL, spin_axis) AS spin_axis
    )
    FROM pitches
),
listed AS (
    SELECT
        *,
        list_value(unpack(COLUMNS(*)::VARCHAR)) AS cells,
        list_value(unpack(typeof(COLUMNS(*)) = 'DOUBLE')) AS is_double
    FROM repaired
),
sorted_by_type AS (
    SELECT
        *,
        list_where(cells, is_double)::DOUBLE[] AS doubles,
        list_where(cells, [NOT d FOR d IN is_double]) AS integers
    FROM listed
)
SELECT
    game_id, at_bat_number, pitch_number, pitcher AS pitcher_id, batter AS batter_id,
    release_spin_rate, release_extension, spin_axis,
    array_to_string([coalesce(v, '<null>') FOR v IN integers], '|') AS integer_values,
    list_count(doubles)::INT AS double_count,
    coalesce(list_sum([abs(v) FOR v IN doubles IF isfinite(v)]), 0) AS double_sum
FROM sorted_by_type
