WITH chances AS (
    SELECT
        year(game_date)::INT AS season,
        if(home_team_odds > 0, 100 / (home_team_odds + 100), home_team_odds / (home_team_odds - 100)) AS home,
        if(away_team_odds > 0, 100 / (away_team_odds + 100), away_team_odds / (away_team_odds - 100)) AS away
    FROM (${odds_table})
    WHERE abs(home_team_odds) >= 100 AND abs(away_team_odds) >= 100 AND game_date IS NOT NULL
),
expected AS (
    SELECT season, count(*) AS n, avg(home / (home + away)) AS rate, avg(home + away - 1) AS margin
    FROM chances
    GROUP BY season
),
observed AS (
    SELECT year(game_date)::INT AS season, count(*) AS n, avg((home_score > away_score)::INT) AS rate
    FROM games
    JOIN (${final_scores}) USING (game_id)
    WHERE home_score <> away_score
    GROUP BY season
)
SELECT
    season,
    coalesce(expected.n, 0) AS lines,
    expected.rate AS implied_home_win_rate,
    margin AS bookmaker_margin,
    coalesce(observed.n, 0) AS games,
    observed.rate AS home_win_rate
FROM expected
FULL JOIN observed USING (season)
