-- uses: merged_log_events
SELECT access_time, uid, event_name, event_date, ip, country, province, city, sid, platform, browser_name,
       product_id, os_name, param_count
FROM merged_log_events
