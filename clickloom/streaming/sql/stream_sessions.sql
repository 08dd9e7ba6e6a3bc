-- uses: topic_events
WITH paused AS (
    SELECT *, access_time - lag(access_time) OVER (PARTITION BY uid ORDER BY access_time) AS pause
    FROM topic_events WHERE is_timely
)
SELECT uid, min(access_time) AS session_start, max(access_time) AS session_end, count(*) AS event_count,
       count(*) FILTER (event_name IN ('e_pv', 'e_bp')) AS page_views
FROM (SELECT *, count(*) FILTER (pause > 120000) OVER (PARTITION BY uid ORDER BY access_time) AS session_no FROM paused)
GROUP BY uid, session_no
