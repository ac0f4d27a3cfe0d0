SELECT * EXCLUDE (home_team, away_team) FROM (${odds_records})
