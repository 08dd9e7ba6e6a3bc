-- uses: stored_events, sessionize_events
WITH numbered AS (
    SELECT e.*, new_sid, row_number() OVER (PARTITION BY e.uid ORDER BY e.access_time, row_key) AS event_no
    FROM stored_events e JOIN sessionize_events USING (row_key)
)
SELECT event_date, p.platform, count(DISTINCT uid) AS active_users, count(*) FILTER (event_no = 1) AS new_users,
       count(DISTINCT new_sid) AS session_count, count(*) FILTER (is_page_view) // session_count AS session_length
FROM numbered, unnest([platform_label, 'all']) p(platform) GROUP BY 1, 2
