WITH distances AS (
    SELECT
        abbrev,
        station_id,
        2 * 6371 * asin(sqrt(least(
            sin(radians(s.lat - b.lat) / 2) ** 2
                + cos(radians(b.lat)) * cos(radians(s.lat)) * sin(radians(s.long - b.long) / 2) ** 2,
            1
        ))) AS distance_km
    FROM (FROM ballparks WHERE isfinite(lat) AND isfinite(long)) b, stations s
)
SELECT
    abbrev,
    row_number() OVER (PARTITION BY abbrev ORDER BY distance_km, station_id)::INT AS station_rank,
    station_id,
    distance_km
FROM distances
QUALIFY station_rank <= 10
