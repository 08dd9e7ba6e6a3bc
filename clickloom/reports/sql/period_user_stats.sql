-- uses: stored_events
SELECT period_type,
       CAST(CASE period_type WHEN 'week' THEN event_date - CAST(dayofweek(event_date) AS INTEGER)
                             WHEN 'month' THEN date_trunc('month', event_date)
                             WHEN 'season' THEN date_trunc('quarter', event_date)
                             ELSE date_trunc('year', event_date) END AS DATE) AS period_start,
       p.platform, count(DISTINCT uid) AS active_users, count(*) FILTER (event_name = 'e_l') AS new_install_users,
       count(DISTINCT sid_label) AS session_count, count(*) FILTER (is_page_view) // session_count AS session_length
FROM stored_events, unnest([platform_label, 'all']) p(platform),
     unnest(['week', 'month', 'season', 'year']) t(period_type)
GROUP BY 1, 2, 3
