-- uses: stored_events
SELECT product AS product_id, count(*) FILTER (event_name = 'e_bp') AS view_count,
       count(*) FILTER (event_name = 'e_ad') AS cart_adds,
       count(DISTINCT (uid, sid)) FILTER (sid IS NOT NULL AND event_name = 'e_bp') AS viewing_visits,
       count(DISTINCT (uid, sid)) FILTER (sid IS NOT NULL AND event_name = 'e_ad' AND viewed) AS converting_visits,
       converting_visits / nullif(viewing_visits, 0) AS conversion_rate
FROM (
    SELECT *,
           bool_or(event_name = 'e_bp') OVER (PARTITION BY uid, sid, product ORDER BY access_time, row_key) AS viewed
    FROM stored_events WHERE event_name IN ('e_bp', 'e_ad') AND product IS NOT NULL
) GROUP BY product
