SELECT
    least(days_break, 3) AS rest_days,
    tz_change,
    count(*) AS team_games,
    count(*) FILTER (is_home = (home_score > away_score)) AS wins,
    wins / team_games AS win_rate
FROM (${rest_and_zone_changes})
JOIN (${final_scores}) USING (game_id)
WHERE days_break IS NOT NULL AND home_score <> away_score
GROUP BY rest_days, tz_change
