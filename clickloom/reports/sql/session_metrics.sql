-- uses: stored_events
SELECT event_date, p.platform, sid_label AS sid, (max(access_time) - min(access_time)) // 1000 AS visit_seconds,
       count(*) FILTER (is_page_view) AS visit_steps
FROM stored_events, unnest([platform_label, 'all']) p(platform) GROUP BY 1, 2, 3
