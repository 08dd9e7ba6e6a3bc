-- uses: topic_events
WITH actions AS (
    SELECT * FROM topic_events WHERE is_timely AND sid IS NOT NULL AND product IS NOT NULL
)
SELECT v.message_id, v.uid, v.sid, v.product AS product_id, v.access_time AS view_time, min(a.access_time) AS cart_time
FROM actions v
LEFT JOIN actions a ON a.event_name = 'e_ad' AND a.uid = v.uid AND a.sid = v.sid AND a.product = v.product
                   AND a.access_time - v.access_time BETWEEN 0 AND 1800000
WHERE v.event_name = 'e_bp' GROUP BY 1, 2, 3, 4, 5
