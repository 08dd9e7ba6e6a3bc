-- The usable messages of the topic, located. A timely one arrived within an hour of its event, either way.
-- uses: accepted_lines, located_addresses
SELECT message_id, ip, access_time, event_date, country, province, city, uid, sid, event_name, platform, product_id,
       product, url, CAST(epoch_ms(broker_ms) AS DATE) AS arrival_date,
       abs(epoch_us(broker_time) - 1000 * access_time) <= 3600000000 AS is_timely
FROM accepted_lines JOIN log_topic ON channel = 'topic' AND line_id = message_id JOIN located_addresses USING (ip)
