-- The distinct products that each visit viewed.
-- uses: stored_events
SELECT DISTINCT uid, sid, product
FROM stored_events WHERE event_name = 'e_bp' AND product IS NOT NULL AND sid IS NOT NULL
