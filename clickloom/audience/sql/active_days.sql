-- The days on which each visitor has an event.
-- uses: stored_events
SELECT DISTINCT uid, event_date FROM stored_events
