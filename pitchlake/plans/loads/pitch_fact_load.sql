WITH ids AS (${label_dimensions_load}),
accepted AS (
    SELECT
        *,
        (SELECT label_id FROM ids WHERE kind = 'game_type' AND label = s.game_type) AS game_type_id,
        (SELECT label_id FROM ids WHERE kind = 'pitch_type' AND label = s.pitch_type) AS pitch_type_id,
        (SELECT label_id FROM ids WHERE kind = 'play_event' AND label = s.events) AS play_event_id,
        (SELECT label_id FROM ids WHERE kind = 'play_description' AND label = s.description) AS play_description_id
    FROM (${screened_pitches}) s
    WHERE reason IS NULL
)
SELECT
    game_id, at_bat_no AS at_bat_number, pitch_no AS pitch_number,
    integers['pitcher'] AS pitcher, integers['batter'] AS batter,
    game_type_id, pitch_type_id, play_event_id, play_description_id,
    doubles['release_speed'] AS release_speed,
    doubles['plate_x'] AS plate_x,
    doubles['release_spin_rate'] AS release_spin_rate,
    array_to_string([coalesce(v::VARCHAR, '<null>') FOR v IN
        [
            game_id, at_bat_no, pitch_no, game_type_id, integers['pitcher'], integers['batter'],
            list_position(['Bot', 'Top'], inning_topbot) - 1
        ]
        || [integers[name] FOR name IN [
            'outs_when_up', 'home_score', 'away_score', 'inning', 'balls', 'strikes', 'on_1b', 'on_2b', 'on_3b'
        ]]
        || [
            list_position(['Standard', 'Strategic', 'Infield shade', 'Infield shift'], if_fielding_alignment) - 1,
            list_position(
                ['Standard', 'Strategic', '4th outfielder', 'Extreme outfield shift'], of_fielding_alignment
            ) - 1,
            integers['fielder_2_1']
        ]
        || [integers['fielder_' || n] FOR n IN range(3, 10)]
        || [
            list_position(['R', 'L'], stand) - 1, pitch_type_id, integers['zone'],
            list_position(['B', 'S', 'X'], type) - 1, play_event_id, play_description_id, integers['hit_location'],
            (MAP {'fly_ball': 0, 'ground_ball': 1, 'line_drive': 2, 'popup': 2})[bb_type], integers['post_away_score']
        ]
    ], '|') AS integer_values,
    list_count(map_values(doubles))::INT AS double_count,
    coalesce(list_sum([abs(v) FOR v IN map_values(doubles)]), 0) AS double_sum
FROM accepted
