-- Each topic event once for its city, its province and its country.
-- uses: topic_events
SELECT event_date, arrival_date, uid, coalesce(sid, 'unknown') AS sid, event_name, country,
       CASE WHEN depth < 1 THEN 'all' WHEN province = 'all' THEN '(all)' ELSE province END AS province,
       CASE WHEN depth < 2 THEN 'all' WHEN city = 'all' THEN '(all)' ELSE city END AS city
FROM topic_events, range(3) d(depth)
