-- The events of every visit, numbered in order.
-- uses: stored_events
SELECT *, row_number() OVER (PARTITION BY uid, sid ORDER BY access_time, row_key) AS step_no
FROM stored_events WHERE sid IS NOT NULL
