-- uses: event_store_merge, stats_user
WITH restated AS (
    SELECT event_date, p.label AS platform, count(DISTINCT uid) AS active_users,
           count(*) FILTER (event_name = 'e_l') AS new_install_users,
           count(DISTINCT coalesce(sid, 'unknown')) AS session_count,
           count(*) FILTER (event_name IN ('e_pv', 'e_bp')) // session_count AS session_length
    FROM event_store_merge,
         unnest([CASE platform WHEN 'all' THEN '(all)' ELSE coalesce(platform, 'unknown') END, 'all']) p(label)
    GROUP BY 1, 2
)
SELECT event_date, platform, r.active_users, r.new_install_users, r.session_count, r.session_length,
       o.active_users AS old_active_users, o.session_count AS old_session_count
FROM restated r FULL JOIN stats_user o USING (event_date, platform)
WHERE event_date IN (SELECT event_date FROM stats_user INTERSECT SELECT event_date FROM merged_log_events)
