-- uses: stored_events
WITH visits AS (
    SELECT event_date, uid, sid, min(access_time) AS opened, max(access_time) AS closed
    FROM stored_events WHERE sid IS NOT NULL GROUP BY 1, 2, 3
), at_openings AS (
    SELECT a.event_date, a.opened, count(*) AS open_visits
    FROM visits a JOIN visits b ON a.opened BETWEEN b.opened AND b.closed GROUP BY 1, 2, a.uid, a.sid
)
SELECT event_date, count(*) AS visits, max(open_visits) AS peak_visits,
       first(opened ORDER BY open_visits DESC, opened) AS peak_time
FROM at_openings GROUP BY 1
