SELECT ip, uid, max(burst) AS peak_events, first(access_time ORDER BY burst DESC, access_time) AS peak_start,
       count(*) AS event_count
FROM (
    SELECT ip, uid, access_time,
           count(*) OVER (PARTITION BY ip, uid ORDER BY access_time
                          RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS burst
    FROM event_log
) GROUP BY 1, 2 HAVING peak_events >= 60
