WITH compared AS (
    SELECT station_id, temp - (temp_f - 32.0::DOUBLE) / 1.8 AS difference
    FROM (${game_time_weather})
    JOIN (${game_reported_weather}) USING (game_id)
    WHERE isfinite(difference)
)
SELECT station_id, count(*) AS games, avg(difference) AS mean_difference, avg(abs(difference)) AS mean_distance
FROM compared
GROUP BY station_id
