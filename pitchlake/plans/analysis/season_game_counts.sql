SELECT
    year(game_date)::INT AS season,
    count(*) AS game_count,
    2430::BIGINT AS expected_games,
    2430 - count(*) AS shortfall
FROM (${game_type_backfill})
WHERE game_type = 'R'
GROUP BY season
