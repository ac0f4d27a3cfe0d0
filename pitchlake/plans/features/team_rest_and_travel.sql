SELECT * REPLACE (coalesce(days_break, 999) AS days_break, coalesce(tz_change, 999) AS tz_change)
FROM (${rest_and_zone_changes})
