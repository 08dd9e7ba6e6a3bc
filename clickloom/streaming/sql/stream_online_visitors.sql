-- uses: topic_events
SELECT (access_time // 60000 - minutes_back) * 60000 AS window_start, coalesce(platform, 'unknown') AS platform,
       count(DISTINCT uid) AS visitors, count(*) FILTER (event_name IN ('e_pv', 'e_bp')) AS page_views
FROM topic_events, range(5) w(minutes_back) WHERE is_timely GROUP BY 1, 2
