-- One row per cell of staging, nulls included.
SELECT * FROM raw_pitches UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (COLUMNS(*)))
