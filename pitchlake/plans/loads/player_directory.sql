WITH appearances AS (
    SELECT game_id, pitcher, batter, unnest([
        pitcher, batter, on_1b, on_2b, on_3b,
        fielder_2_1, fielder_3, fielder_4, fielder_5, fielder_6, fielder_7, fielder_8, fielder_9
    ]) AS player_id
    FROM pitches
),
offers(player_id, player_name, name_source, preference, place, tie) AS (
    SELECT try_cast(e.value ->> 'id' AS BIGINT), e.value ->> 'nameFirstLast', 'roster', 1, game_id, e.key
    FROM (${valid_documents}) JOIN games USING (game_id), json_each(data -> 'players') e
    WHERE json_type(data, '$.players') = 'OBJECT'
    UNION ALL SELECT player_id, player_name, 'list', 2, -list_no::BIGINT, player_name FROM player_names
    UNION ALL SELECT pitcher_id, name, 'pitcher', 3, 0, '' FROM pitchers
),
best AS (
    FROM offers
    WHERE player_name NOT IN ('', 'NaN')
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY preference, place, tie) = 1
)
SELECT
    player_id, player_name, name_source, count(DISTINCT game_id) AS game_count,
    bool_or(player_id = pitcher) AS has_pitched, bool_or(player_id = batter) AS has_batted
FROM appearances
LEFT JOIN best USING (player_id)
WHERE player_id IS NOT NULL
GROUP BY ALL
