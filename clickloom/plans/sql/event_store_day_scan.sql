-- uses: stored_events
SELECT uid, sid, access_time, event_name, country, province, city, platform, browser_name, product_id, os_name,
       event_name = 'e_l' AS is_launch, is_page_view
FROM stored_events WHERE event_date = DATE '2024-12-31'
