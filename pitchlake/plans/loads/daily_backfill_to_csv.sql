SELECT day::DATE AS game_date, count(r.game_date) AS row_count, count(r.game_date) > 0 AS written
FROM generate_series(DATE '2008-03-25', DATE '2023-11-25', INTERVAL 1 DAY) AS calendar(day)
LEFT JOIN raw_pitches r ON r.game_date = strftime(day, '%Y-%m-%d')
GROUP BY day
