-- Sessions per day and platform, in total and in each band.
-- uses: session_metrics
SELECT event_date, platform, count(*) AS sessions,
       count(*) FILTER (visit_seconds <= 3) AS time_1s_3s,
       count(*) FILTER (visit_seconds BETWEEN 4 AND 6) AS time_4s_6s,
       count(*) FILTER (visit_seconds BETWEEN 7 AND 9) AS time_7s_9s,
       count(*) FILTER (visit_seconds BETWEEN 10 AND 30) AS time_10s_30s,
       count(*) FILTER (visit_seconds BETWEEN 31 AND 60) AS time_30s_60s,
       count(*) FILTER (visit_seconds BETWEEN 61 AND 180) AS time_1m_3m,
       count(*) FILTER (visit_seconds BETWEEN 181 AND 600) AS time_3m_10m,
       count(*) FILTER (visit_seconds BETWEEN 601 AND 1800) AS time_10m_30m,
       count(*) FILTER (visit_seconds > 1800) AS time_30m,
       count(*) FILTER (visit_steps BETWEEN 1 AND 3) AS step_1_3,
       count(*) FILTER (visit_steps BETWEEN 4 AND 6) AS step_4_6,
       count(*) FILTER (visit_steps BETWEEN 7 AND 9) AS step_7_9,
       count(*) FILTER (visit_steps BETWEEN 10 AND 30) AS step_10_30,
       count(*) FILTER (visit_steps BETWEEN 31 AND 60) AS step_30_60,
       count(*) FILTER (visit_steps > 60) AS step_60
FROM session_metrics GROUP BY ALL
