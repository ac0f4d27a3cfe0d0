WITH staged AS (${staged_keys}),
claims(entity, entity_id, attribute, value) AS (
    SELECT 'game', game_id, 'game_date', game_date FROM staged
    UNION SELECT 'game', game_id, 'home_team', home_team FROM staged
    UNION SELECT 'game', game_id, 'away_team', away_team FROM staged
    UNION SELECT 'game', game_id, 'game_type', game_type FROM staged
    UNION SELECT 'pitcher', pitcher_id, 'player_name', player_name FROM staged
    UNION SELECT 'pitcher', pitcher_id, 'p_throws', p_throws FROM staged
)
SELECT entity, entity_id, attribute, count(*) AS value_count, min(value) AS lowest_value, max(value) AS highest_value
FROM claims
WHERE entity_id IS NOT NULL AND value <> 'NaN'
GROUP BY ALL
HAVING value_count > 1
