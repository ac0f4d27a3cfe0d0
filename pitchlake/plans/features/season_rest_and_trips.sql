WITH changes AS (
    SELECT
        *,
        year(game_date)::INT AS season,
        row_number() OVER history AS game_no,
        date_diff('day', lag(game_date) OVER history, game_date) AS gap,
        is_home IS DISTINCT FROM lag(is_home) OVER history AS opens_stretch
    FROM (${team_sides})
    WINDOW history AS (PARTITION BY team_id, year(game_date) ORDER BY game_date, game_id, is_home DESC)
),
stretches AS (
    SELECT *, count_if(opens_stretch) OVER (PARTITION BY team_id, season ORDER BY game_no)::INT AS stretch_no
    FROM changes
)
SELECT
    game_id, team_id, is_home, season, coalesce(gap, 999)::INT AS days_break, stretch_no,
    row_number() OVER (PARTITION BY team_id, season, stretch_no ORDER BY game_no)::INT AS stretch_game,
    count(*) OVER (PARTITION BY team_id, season, stretch_no)::INT AS stretch_length
FROM stretches
