-- The events of the log folders, their copies merged cell by cell, then located.
-- uses: accepted_lines, line_parameters, located_addresses
SELECT * FROM (
    SELECT access_time, uid, event_name, event_date, max(ip) AS ip, max(sid) AS sid, max(platform) AS platform,
           max(product_id) AS product_id, max(url) AS url,
           max(param_value) FILTER (param_name = 'b_n') AS browser_name,
           max(param_value) FILTER (param_name = 'os_n') AS os_name,
           CAST(count(DISTINCT param_name) AS INTEGER) AS param_count
    FROM accepted_lines JOIN line_parameters USING (channel, line_id) WHERE channel = 'folder' GROUP BY 1, 2, 3, 4
) JOIN located_addresses USING (ip)
