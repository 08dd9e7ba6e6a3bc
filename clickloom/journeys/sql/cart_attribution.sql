-- uses: stored_events
SELECT a.row_key, a.uid, t.row_key AS touch_key, t.referrer_host AS touch_host,
       a.access_time - t.access_time AS delay_ms
FROM (SELECT * FROM event_log WHERE event_name = 'e_ad') a
LEFT JOIN (SELECT * FROM stored_events WHERE referrer_host NOT IN ('', 'shop.example')) t
       ON t.uid = a.uid AND a.access_time - t.access_time BETWEEN 0 AND 604800000
QUALIFY row_number() OVER (PARTITION BY a.row_key ORDER BY t.access_time DESC, t.row_key DESC) = 1
