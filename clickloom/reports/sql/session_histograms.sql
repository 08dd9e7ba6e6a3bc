-- uses: session_band_counts
SELECT event_date, platform, band, session_count
FROM session_band_counts UNPIVOT (session_count FOR band IN (COLUMNS('^(time|step)_')))
