SELECT game_id, at_bat_number, pitch_number, inning_topbot, pitcher, batter, pitch_type_id, play_event_id
FROM pitches
WHERE inning = 9 AND outs_when_up = 2 AND balls = 3 AND strikes = 2
