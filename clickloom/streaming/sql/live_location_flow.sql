-- uses: topic_cell_events, stored_flow_facts
WITH live AS (
    SELECT CAST(event_date AS VARCHAR) AS calendar, country, province, city, count(*) FILTER (event_name = 'e_l') AS nu,
           count(DISTINCT uid) AS uv, count(*) FILTER (event_name IN ('e_pv', 'e_bp')) AS pv, count(DISTINCT sid) AS sn,
           count(*) FILTER (session_events = 1) AS on_count
    FROM (
        SELECT *, count(*) OVER (PARTITION BY event_date, country, province, city, sid) AS session_events
        FROM topic_cell_events
    ) GROUP BY 1, 2, 3, 4
)
SELECT * FROM live
UNION ALL
SELECT * EXCLUDE (created) FROM stored_flow_facts ANTI JOIN live USING (calendar, country, province, city)
