-- uses: accepted_lines
SELECT uid, 'e_l' AS event_name, access_time, ip, sid, platform
FROM accepted_lines WHERE channel = 'folder' AND uid NOT IN (SELECT uid FROM event_log)
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY access_time, line_id) = 1
