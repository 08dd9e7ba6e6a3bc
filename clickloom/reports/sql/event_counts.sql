-- uses: stored_events
SELECT event_date, p.platform, n.label AS event_name, count(*) AS event_count
FROM stored_events, unnest([platform_label, 'all']) p(platform),
     unnest([CASE event_name WHEN 'all' THEN '(all)' ELSE event_name END, 'all']) n(label)
GROUP BY 1, 2, 3
