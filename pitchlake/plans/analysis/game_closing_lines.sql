WITH records AS (
    SELECT
        row_number() OVER () AS record_id, *,
        CASE WHEN home_team_odds >= 100 THEN 100 / (home_team_odds + 100)
             WHEN home_team_odds <= -100 THEN -home_team_odds / (100 - home_team_odds) END AS home,
        CASE WHEN away_team_odds >= 100 THEN 100 / (away_team_odds + 100)
             WHEN away_team_odds <= -100 THEN -away_team_odds / (100 - away_team_odds) END AS away
    FROM (SELECT DISTINCT * FROM (${odds_records}))
),
names AS (SELECT team_id, team FROM teams JOIN ballparks USING (abbrev) WHERE team <> ''),
fits AS (
    SELECT game_id, home, away, total_at_close, count(*) OVER (PARTITION BY record_id) AS games_fitted
    FROM games g
    JOIN names host ON host.team_id = home_team_id
    JOIN names visitor ON visitor.team_id = away_team_id
    JOIN records r ON r.game_date = g.game_date AND home_team = host.team AND away_team = visitor.team
)
SELECT
    game_id,
    count(*) FILTER (games_fitted = 1) AS matched_records,
    count(*) FILTER (games_fitted > 1) AS ambiguous_records,
    avg(home / (home + away)) FILTER (games_fitted = 1) AS home_win_chance,
    avg(total_at_close) FILTER (games_fitted = 1) AS closing_total
FROM games
LEFT JOIN fits USING (game_id)
GROUP BY game_id
