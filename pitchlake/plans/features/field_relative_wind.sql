WITH winds AS MATERIALIZED (
    SELECT game_id, try_cast(data ->> '$.venue.location.azimuthAngle' AS DOUBLE) AS azimuth, wspd, wdir
    FROM (${game_time_weather})
    JOIN (${valid_documents}) USING (game_id)
    WHERE isfinite(azimuth) AND isfinite(wspd) AND isfinite(wdir)
)
SELECT
    *,
    round(-wspd * cos(radians(wdir - azimuth)), 6) AS wind_out,
    round(-wspd * sin(radians(wdir - azimuth)), 6) AS wind_across
FROM winds
