-- uses: stored_events
SELECT event_date, coalesce(tracker_version, 'unknown') AS tracker_version, count(*) AS event_count,
       count(*) FILTER (sid IS NULL) AS missing_sid, count(*) FILTER (platform IS NULL) AS missing_platform,
       count(*) FILTER (country = 'unknown') AS unknown_place,
       count(*) FILTER (event_name NOT IN ('e_l', 'e_pv', 'e_bp', 'e_ad', 'e_s')) AS unknown_event,
       count(*) FILTER (event_name IN ('e_bp', 'e_ad') AND product IS NULL) AS bad_product,
       count(*) FILTER (client_time IS NULL OR NOT regexp_full_match(client_time, '[0-9]{1,13}')) AS bad_client_time,
       count(*) FILTER (regexp_full_match(client_time, '[0-9]{1,13}')
                        AND abs(try_cast(client_time AS HUGEINT) - access_time) > 300000) AS skewed_clock
FROM stored_events GROUP BY 1, 2
