SELECT team_id, abbrev, nullif(venue, '') AS venue, nullif(team, '') AS team, lat, long
FROM ballparks
JOIN teams USING (abbrev)
