-- uses: stored_events
SELECT event_date, b.label AS browser_name, o.label AS os_name, count(DISTINCT uid) AS active_users,
       count(DISTINCT sid_label) AS session_count, count(*) FILTER (is_page_view) AS page_views
FROM stored_events,
     unnest([CASE browser_name WHEN 'all' THEN '(all)' ELSE coalesce(browser_name, 'unknown') END, 'all']) b(label),
     unnest([CASE os_name WHEN 'all' THEN '(all)' ELSE coalesce(os_name, 'unknown') END, 'all']) o(label)
GROUP BY 1, 2, 3
