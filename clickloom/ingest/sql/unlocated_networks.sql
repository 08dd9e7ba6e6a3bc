-- uses: located_addresses
SELECT format('{}.{}.{}.0/24', ip_number // 16777216, ip_number // 65536 % 256, ip_number // 256 % 256) AS network,
       count(*) AS event_count, count(DISTINCT uid) AS visitors, count(DISTINCT ip_number) AS addresses
FROM event_log JOIN located_addresses a USING (ip) WHERE ip_number IS NOT NULL AND a.country = 'unknown' GROUP BY 1
