WITH results AS (
    SELECT *, if(is_home, home_score, away_score) AS own, if(is_home, away_score, home_score) AS other
    FROM (${team_sides})
    JOIN (${final_scores}) USING (game_id)
)
SELECT
    team_id,
    year(game_date)::INT AS season,
    count(*) FILTER (own > other) AS wins,
    count(*) FILTER (own < other) AS losses,
    count(*) FILTER (own = other) AS ties,
    sum(own) AS runs_for,
    sum(other) AS runs_against
FROM results
GROUP BY team_id, season
