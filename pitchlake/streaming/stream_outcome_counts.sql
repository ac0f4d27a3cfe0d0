SELECT year(game_day)::INT AS season, events AS event, count(DISTINCT (game_id, at_bat_no)) AS at_bats
FROM (${staged_keys})
WHERE events <> 'NaN' AND game_day IS NOT NULL AND game_id IS NOT NULL AND at_bat_no IS NOT NULL
GROUP BY ALL
