WITH required(table_name, column_name) AS (
    SELECT 'code_labels', unnest(['label_id', 'kind', 'label'])
    UNION ALL SELECT 'teams', unnest(['team_id', 'abbrev', 'time_zone'])
    UNION ALL SELECT 'pitchers', 'pitcher_id'
    UNION ALL SELECT 'games', unnest(['game_id', 'game_date', 'home_team_id', 'away_team_id'])
    UNION ALL SELECT 'pitches', unnest([
        'game_id', 'at_bat_number', 'pitch_number', 'pitcher', 'batter', 'inning_topbot', 'outs_when_up',
        'home_score', 'away_score', 'inning', 'balls', 'strikes'
    ])
),
nulls(table_name, column_name, row_count) AS (
    SELECT 'code_labels', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM code_labels) ON COLUMNS(*))
    UNION ALL SELECT 'teams', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM teams) ON COLUMNS(*))
    UNION ALL SELECT 'pitchers', 'pitcher_id', count(*) - count(pitcher_id) FROM pitchers
    UNION ALL SELECT 'games', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM games) ON COLUMNS(*))
    UNION ALL
    SELECT 'pitches', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM pitches) ON COLUMNS(*))
),
copies(table_name, column_name, n) AS (
    SELECT 'code_labels', 'label_id', count(*) FROM code_labels GROUP BY label_id
    UNION ALL SELECT 'code_labels', 'kind, label', count(*) FROM code_labels GROUP BY kind, label
    UNION ALL SELECT 'teams', 'team_id', count(*) FROM teams GROUP BY team_id
    UNION ALL SELECT 'teams', 'abbrev', count(*) FROM teams GROUP BY abbrev
    UNION ALL SELECT 'pitchers', 'pitcher_id', count(*) FROM pitchers GROUP BY pitcher_id
    UNION ALL SELECT 'games', 'game_id', count(*) FROM games GROUP BY game_id
    UNION ALL SELECT 'pitches', 'game_id, at_bat_number, pitch_number', count(*) FROM pitches
    GROUP BY game_id, at_bat_number, pitch_number
),
links(table_name, column_name, is_orphan) AS (
    SELECT 'games', 'home_team_id', home_team_id NOT IN (SELECT team_id FROM teams) FROM games
    UNION ALL SELECT 'games', 'away_team_id', away_team_id NOT IN (SELECT team_id FROM teams) FROM games
    UNION ALL SELECT 'pitches', 'game_id', game_id NOT IN (SELECT game_id FROM games) FROM pitches
    UNION ALL SELECT 'pitches', 'pitcher', pitcher NOT IN (SELECT pitcher_id FROM pitchers) FROM pitches
    UNION ALL SELECT 'pitches', name, id NOT IN (SELECT label_id FROM code_labels)
    FROM pitches UNPIVOT INCLUDE NULLS (
        id FOR name IN (game_type_id, pitch_type_id, play_event_id, play_description_id)
    )
)
SELECT *, row_count = 0 AS passed
FROM (
    SELECT table_name, 'not_null' AS rule, column_name, row_count FROM nulls NATURAL JOIN required
    UNION ALL SELECT table_name, 'unique', column_name, sum(if(n > 1, n, 0))::BIGINT FROM copies GROUP BY ALL
    UNION ALL SELECT table_name, 'foreign_key', column_name, count(*) FILTER (is_orphan) FROM links GROUP BY ALL
    UNION ALL SELECT 'pitches', 'foreign_key', 'batter', NULL
)
