WITH at_bats AS (
    SELECT game_id, at_bat_number, arg_min(p, pitch_number) AS opening, arg_max(p, pitch_number) AS closing
    FROM pitches p
    GROUP BY game_id, at_bat_number
),
valued AS (
    SELECT *, if(closing.woba_denom = 1 AND isfinite(closing.woba_value), closing.woba_value, NULL) AS value
    FROM at_bats
    JOIN games USING (game_id)
)
SELECT
    game_id, at_bat_number, year(game_date)::INT AS season, opening.inning, opening.outs_when_up AS outs,
    (opening.on_1b IS NOT NULL)::INT + 2 * (opening.on_2b IS NOT NULL)::INT + 4 * (opening.on_3b IS NOT NULL)::INT AS bases,
    (opening.away_score - opening.home_score) * if(opening.inning_topbot = 1, 1, -1) AS batting_lead,
    closing.batter AS batter_id, closing.pitcher AS pitcher_id, label AS event,
    count(value) OVER batting AS batter_plays, avg(value) OVER batting AS batter_woba,
    count(value) OVER pitching AS pitcher_plays, avg(value) OVER pitching AS pitcher_woba,
    count(value) OVER meeting AS matchup_plays, avg(value) OVER meeting AS matchup_woba
FROM valued
LEFT JOIN code_labels ON label_id = closing.play_event_id
WINDOW
    batting AS (PARTITION BY closing.batter
        ORDER BY game_date, game_id, at_bat_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    pitching AS (PARTITION BY closing.pitcher
        ORDER BY game_date, game_id, at_bat_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    meeting AS (PARTITION BY closing.batter, closing.pitcher
        ORDER BY game_date, game_id, at_bat_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
