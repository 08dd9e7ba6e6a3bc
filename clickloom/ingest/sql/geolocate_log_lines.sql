-- uses: accepted_lines, located_addresses
SELECT line_id, ip, ip_number, country, province, city
FROM accepted_lines JOIN located_addresses USING (ip) WHERE channel = 'folder'
