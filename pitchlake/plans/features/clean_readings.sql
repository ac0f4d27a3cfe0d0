-- Each reading once, with NaN as null. It is found by its text, as Parquet's min and max can hide it from isnan.
SELECT DISTINCT
    station_id,
    obs_time,
    CASE
        WHEN COLUMNS(* EXCLUDE (station_id, obs_time))::VARCHAR NOT LIKE '%nan'
        THEN COLUMNS(* EXCLUDE (station_id, obs_time))
    END AS '\0'
FROM observations
