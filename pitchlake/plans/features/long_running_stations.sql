-- The stations whose hourly record spans every season.
SELECT station_id FROM stations WHERE hourly_start < TIMESTAMP '2008-01-01' AND hourly_end > TIMESTAMP '2024-01-01'
