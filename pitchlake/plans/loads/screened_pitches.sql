-- Each distinct staged row with its copies, its numeric columns as maps, and why it is rejected, if it is.
WITH distinct_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM (SELECT *, count(*) AS copies FROM (${staged_keys}) GROUP BY ALL)
),
readings(name, form, bits) AS (
    SELECT unnest(['game_pk', 'pitcher', 'batter']), 'integer', 64
    UNION ALL
    SELECT unnest(['at_bat_number', 'pitch_number', 'inning', 'outs_when_up', 'balls', 'strikes',
                   'home_score', 'away_score', 'post_away_score']), 'integer', 32
    UNION ALL
    SELECT unnest(['on_1b', 'on_2b', 'on_3b', 'fielder_2_1'] || ['fielder_' || n FOR n IN range(3, 10)]), 'whole', 64
    UNION ALL
    SELECT unnest(['zone', 'hit_location']), 'whole', 32
    UNION ALL
    SELECT column_name, 'number', NULL FROM (DESCRIBE pitches) WHERE column_type = 'DOUBLE'
),
cells AS (
    SELECT
        row_id, name, form, bits,
        if(text SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *', try_cast(text AS DOUBLE), NULL) AS number,
        CASE
            WHEN text SIMILAR TO ' *[+-]?\d+ *' THEN try_cast(text AS BIGINT)
            WHEN form = 'whole' AND abs(number) < 1e9 THEN round(number)::BIGINT
            WHEN form = 'whole' AND isfinite(number) THEN try_cast(try_cast(text AS DECIMAL(38, 10)) AS BIGINT)
        END AS whole
    FROM (
        UNPIVOT (SELECT * EXCLUDE (game_id, at_bat_no, pitch_no, pitcher_id, game_day, copies) FROM distinct_rows)
        ON COLUMNS(* EXCLUDE (row_id)) INTO NAME name VALUE text
    )
    JOIN readings USING (name)
    WHERE text <> 'NaN'
),
typed AS (
    SELECT
        row_id,
        map(list(name), list(whole)) AS integers,
        map(list(name), list(if(form = 'number', number, NULL))) AS doubles,
        bool_or(CASE bits
            WHEN 64 THEN whole IS NULL
            WHEN 32 THEN try_cast(whole AS INT) IS NULL
            ELSE isfinite(number) IS NOT TRUE
        END) AS is_unreadable
    FROM cells
    GROUP BY row_id
),
faulted AS (
    SELECT
        r.*, integers, doubles,
        CASE
            WHEN is_unreadable THEN 'unreadable'
            WHEN coalesce(inning_topbot, '') NOT IN ('Top', 'Bot') OR list_has_all(map_keys(integers), [
                'game_pk', 'at_bat_number', 'pitch_number', 'pitcher', 'batter', 'inning', 'outs_when_up',
                'balls', 'strikes', 'home_score', 'away_score']) IS NOT TRUE THEN 'required'
            WHEN game_day IS NULL OR 'NaN' IN (coalesce(home_team, 'NaN'), coalesce(away_team, 'NaN')) THEN 'game'
            WHEN EXISTS (
                FROM pitches p
                WHERE p.game_id = r.game_id AND p.at_bat_number = r.at_bat_no AND p.pitch_number = r.pitch_no
            ) THEN 'stored'
        END AS fault
    FROM distinct_rows r
    LEFT JOIN typed USING (row_id)
)
SELECT
    *,
    coalesce(fault, if(count_if(fault IS NULL) OVER same_key > 1, 'conflict', NULL)) AS reason
FROM faulted
WINDOW same_key AS (PARTITION BY game_id, at_bat_no, pitch_no)
