-- uses: active_days, calendar_days
WITH states AS (
    SELECT week_start, uid, bool_or(event_date BETWEEN week_start AND week_start + 6) AS is_active,
           bool_or(event_date BETWEEN week_start - 7 AND week_start - 1) AS was_active,
           bool_or(event_date < week_start) AS was_known
    FROM (SELECT DISTINCT day - CAST(dayofweek(day) AS INTEGER) AS week_start FROM calendar_days)
    JOIN active_days ON event_date < week_start + 7 GROUP BY 1, 2
)
SELECT week_start, count(*) FILTER (is_active) AS active_users, count(*) FILTER (NOT was_known) AS new_users,
       count(*) FILTER (is_active AND was_active) AS retained_users,
       count(*) FILTER (is_active AND was_known AND NOT was_active) AS resurrected_users,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed_users
FROM states GROUP BY week_start
