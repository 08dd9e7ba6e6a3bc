-- uses: stored_events
SELECT event_date, hour_no, country, place[1] AS province, place[2] AS city,
       count(*) FILTER (event_name = 'e_l') AS nu, count(DISTINCT uid) AS uv, count(*) FILTER (is_page_view) AS pv,
       count(DISTINCT sid_label) AS sn, count(*) FILTER (session_events = 1) AS on_count
FROM (
    SELECT *, CAST(hour(epoch_ms(access_time)) AS INTEGER) AS hour_no,
           count(*) OVER (PARTITION BY event_date, hour_no, country, place, sid_label) AS session_events
    FROM stored_events, unnest([[province_label, city_label], [province_label, 'all'], ['all', 'all']]) l(place)
) GROUP BY 1, 2, 3, 4, 5
