WITH marked AS (
    SELECT row_key, uid, access_time,
           coalesce(access_time - lag(access_time) OVER (PARTITION BY uid ORDER BY access_time) > 120000, true) AS opens
    FROM event_log
)
SELECT *, uid || '@' || session_start AS new_sid FROM (
    SELECT row_key, uid, access_time, max(access_time) FILTER (opens) OVER so_far AS session_start,
           count(*) FILTER (opens) OVER so_far AS session_no
    FROM marked WINDOW so_far AS (PARTITION BY uid ORDER BY access_time)
)
