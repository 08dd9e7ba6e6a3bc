-- uses: topic_events
SELECT message_id, ip, access_time, event_date, country, province, city, uid, sid, event_name, platform, product_id
FROM topic_events
