-- uses: merged_log_events
SELECT access_time, uid, event_name, CAST(epoch_ms(access_time) AS DATE) AS event_date, coalesce(n.ip, s.ip) AS ip,
       coalesce(n.country, s.country) AS country, coalesce(n.province, s.province) AS province,
       coalesce(n.city, s.city) AS city, coalesce(n.sid, s.sid) AS sid, coalesce(n.platform, s.platform) AS platform,
       coalesce(n.url, s.url) AS url,
       CASE WHEN n.ip IS NULL THEN 'stored' WHEN s.ip IS NULL THEN 'new' ELSE 'both' END AS origin
FROM event_log s FULL JOIN merged_log_events n USING (access_time, uid, event_name)
