WITH rare AS (
    SELECT play_event_id FROM pitches GROUP BY ALL HAVING 100 * count(*) < (SELECT count(play_event_id) FROM pitches)
)
SELECT game_id, at_bat_number, pitch_number, pitch_type, description, event, game_date, abbrev AS home_team
FROM (${labelled_pitches})
SEMI JOIN (FROM pitches JOIN rare USING (play_event_id)) USING (game_id, at_bat_number)
LEFT JOIN games USING (game_id)
LEFT JOIN teams ON team_id = home_team_id
