WITH staged(abbrev) AS (SELECT home_team FROM raw_pitches UNION SELECT away_team FROM raw_pitches)
SELECT team_id, abbrev, time_zone, false AS is_new FROM teams
UNION ALL
SELECT (SELECT coalesce(max(team_id), 0) FROM teams) + row_number() OVER (ORDER BY abbrev), abbrev, 0, true
FROM (SELECT abbrev FROM staged WHERE abbrev <> 'NaN' EXCEPT SELECT abbrev FROM teams)
