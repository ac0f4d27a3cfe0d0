WITH players AS (
    SELECT *, try_cast(regexp_extract(entry ->> 'birthDate', '^\d{4}-\d\d-\d\d$') AS DATE) AS born
    FROM (${roster_entries})
),
cities AS (SELECT game_id, data ->> '$.venue.location.city' AS city FROM (${valid_documents}))
SELECT
    game_id,
    player_id,
    strftime(born, '%m-%d') = strftime(game_date, '%m-%d') AS is_birthday,
    (game_date - born)::INT AS age_days,
    lower(trim(entry ->> 'birthCity', ' ')) = lower(trim(city, ' ')) AS is_hometown
FROM players
JOIN games USING (game_id)
JOIN cities USING (game_id)
