-- Every day from the first event to the last.
-- uses: stored_events
SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS day FROM stored_events
