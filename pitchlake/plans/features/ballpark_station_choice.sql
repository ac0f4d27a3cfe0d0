WITH chosen AS (
    FROM (${nearest_stations})
    SEMI JOIN (${long_running_stations}) USING (station_id)
    QUALIFY row_number() OVER (PARTITION BY abbrev ORDER BY station_rank) = 1
)
SELECT team_id, abbrev, station_id, station_rank, distance_km FROM teams LEFT JOIN chosen USING (abbrev)
