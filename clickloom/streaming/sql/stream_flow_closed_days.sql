-- uses: topic_cell_events
SELECT event_date, country, province, city, count(*) FILTER (event_name = 'e_l') AS nu, count(DISTINCT uid) AS uv,
       count(*) FILTER (event_name IN ('e_pv', 'e_bp')) AS pv, count(DISTINCT sid) AS sn,
       count(*) FILTER (session_events = 1) AS on_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY event_date, country, province, city, sid) AS session_events
    FROM topic_cell_events WHERE arrival_date - event_date < 2
) GROUP BY 1, 2, 3, 4
