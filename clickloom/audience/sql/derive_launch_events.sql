SELECT uid, 'e_l' AS event_name, access_time, sid, platform, country, province, city,
       count(*) FILTER (e.event_name = 'e_l') OVER (PARTITION BY uid) AS sent_launches
FROM event_log e QUALIFY row_number() OVER (PARTITION BY uid ORDER BY access_time, row_key) = 1
