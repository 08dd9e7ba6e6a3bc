-- The place of every address in the logs, on the topic and in the stored events.
-- uses: line_fields, judged_rules
WITH addresses AS (
    SELECT ip, try_cast(string_split(ip, '.') AS BIGINT[]) AS octets,
           CASE WHEN regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}') AND list_max(octets) <= 255
                THEN ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] END AS ip_number
    FROM (SELECT fields[1] AS ip FROM line_fields UNION SELECT ip FROM event_log)
)
SELECT ip, ip_number, coalesce(r.country, 'unknown') AS country, coalesce(r.province, 'unknown') AS province,
       coalesce(r.city, 'unknown') AS city
FROM addresses LEFT JOIN (SELECT * FROM judged_rules WHERE fault IS NULL) r ON ip_number BETWEEN start_ip AND end_ip
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY end_ip - start_ip, start_ip, r.country, r.province, r.city) = 1
