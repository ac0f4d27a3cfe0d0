SELECT game_pk, at_bat_number, pitch_number, reason, copies
FROM (${screened_pitches})
WHERE reason IS NOT NULL
