-- uses: accepted_lines
WITH all_events AS (
    SELECT access_time, uid, event_name, bool_or(is_stored) AS is_stored FROM (
        SELECT access_time, uid, event_name, true AS is_stored FROM event_log
        UNION ALL
        SELECT access_time, uid, event_name, false FROM accepted_lines WHERE channel = 'folder'
    ) GROUP BY 1, 2, 3
), paused AS (
    SELECT *, access_time - lag(access_time) OVER (PARTITION BY uid ORDER BY access_time) AS pause FROM all_events
)
SELECT uid, min(access_time) AS session_start, max(access_time) AS session_end, count(*) AS event_count,
       CASE WHEN bool_and(is_stored) THEN 'kept' WHEN bool_or(is_stored) THEN 'changed' ELSE 'new' END AS status
FROM (SELECT *, count(*) FILTER (pause > 120000) OVER (PARTITION BY uid ORDER BY access_time) AS session_no FROM paused)
GROUP BY uid, session_no
