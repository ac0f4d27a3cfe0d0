WITH fields AS (${odds_fields}),
headings AS (SELECT file_name, text AS heading, min(field_no) AS field_no FROM fields WHERE record_no = 0 GROUP BY ALL),
typed AS (
    SELECT
        *,
        if(text SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *', try_cast(text AS DOUBLE), NULL) AS number,
        if(text SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(text AS DATE), NULL) AS day
    FROM fields
    LEFT JOIN headings USING (file_name, field_no)
    WHERE record_no > 0
)
SELECT
    max(number) FILTER (heading = 'Home Team Odds' AND isfinite(number)) AS home_team_odds,
    max(number) FILTER (heading = 'Away Team Odds' AND isfinite(number)) AS away_team_odds,
    max(number) FILTER (heading = 'Total at Close' AND isfinite(number)) AS total_at_close,
    max(day) FILTER (heading = 'Game Date') AS game_date,
    max(text) FILTER (heading = 'Home Team') AS home_team,
    max(text) FILTER (heading = 'Away Team') AS away_team
FROM typed
GROUP BY file_name, record_no
