SELECT abbrev, 'teams' AS found_in FROM teams ANTI JOIN ballparks USING (abbrev)
UNION
SELECT abbrev, 'ballparks' FROM ballparks ANTI JOIN teams USING (abbrev)
