-- The statements of a single load are used twice. The second time, the tables' names stand for the first load's results.
WITH first_labels AS MATERIALIZED (SELECT label_id, kind, label FROM (${label_dimensions_load})),
first_teams AS MATERIALIZED (SELECT team_id, abbrev, time_zone FROM (${team_dimension_load})),
first_games AS MATERIALIZED (SELECT * EXCLUDE (is_new) FROM (${game_dimension_load})),
first_pitches AS MATERIALIZED (
    FROM pitches UNION ALL BY NAME SELECT * EXCLUDE (integer_values, double_count, double_sum) FROM (${pitch_fact_load})
)
FROM (
    WITH raw_pitches AS (FROM raw_pitches_next),
    code_labels AS (FROM first_labels),
    teams AS (FROM first_teams),
    games AS (FROM first_games),
    pitches AS (FROM first_pitches),
    final_pitches AS (SELECT *, 1 AS load_no FROM pitches UNION ALL BY NAME SELECT *, 2 AS load_no FROM (${pitch_fact_load}))
    SELECT
        game_id, game_date, home_team_id, away_team_id,
        arg_min(game_type_id, (load_no, at_bat_number, pitch_number)) AS game_type_id,
        if(is_new, NULL, coalesce(bool_and(pitch_type_id IS NOT NULL) FILTER (load_no = 1), false)) AS was_valid,
        bool_and(pitch_type_id IS NOT NULL) AS is_valid,
        count(load_no) AS pitch_count,
        count(*) FILTER (load_no = 2) AS pitches_added,
        sum(coalesce(pitch_type_id, 0) + coalesce(play_event_id, 0) + coalesce(play_description_id, 0))::BIGINT
            AS label_id_sum
    FROM (${game_dimension_load})
    LEFT JOIN final_pitches USING (game_id)
    GROUP BY game_id, game_date, home_team_id, away_team_id, is_new
)
