-- uses: located_addresses
SELECT row_key, e.country AS old_country, e.province AS old_province, e.city AS old_city, a.country, a.province, a.city
FROM event_log e JOIN located_addresses a USING (ip)
WHERE e.country <> a.country OR e.province <> a.province OR e.city <> a.city
