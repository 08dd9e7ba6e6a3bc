-- The accepted lines of the log folders, each with a map of its parameters in order of name.
-- uses: accepted_lines, line_parameters
SELECT line_id, log_date, ip, access_time, event_date, uid, event_name,
       map_from_entries(list((param_name, param_value) ORDER BY param_name)) AS params
FROM accepted_lines JOIN line_parameters USING (channel, line_id) WHERE channel = 'folder' GROUP BY ALL
