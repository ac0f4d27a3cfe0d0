SELECT
    station_id,
    obs_time::DATE AS obs_date,
    count(*) AS readings,
    min(temp) FILTER (isfinite(temp)) AS min_temp,
    max(temp) FILTER (isfinite(temp)) AS max_temp,
    avg(rhum) FILTER (isfinite(rhum)) AS avg_rhum,
    sum(prcp) FILTER (isfinite(prcp)) AS total_prcp,
    max(wspd) FILTER (isfinite(wspd)) AS max_wspd
FROM (${clean_readings})
GROUP BY ALL
