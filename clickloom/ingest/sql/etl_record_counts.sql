-- uses: judged_lines, accepted_lines
SELECT j.log_date, count(*) AS input_records,
       count(*) FILTER (reject_reason IN ('blank', 'field_count')) AS filtered_records,
       count(*) FILTER (reject_reason NOT IN ('blank', 'field_count')) AS invalid_records,
       count(a.line_id) AS accepted_records,
       count(DISTINCT (a.access_time, a.uid, a.event_name)) FILTER (reject_reason IS NULL) AS distinct_events,
       count(*) FILTER (a.event_date < j.log_date) AS late_records
FROM judged_lines j LEFT JOIN accepted_lines a ON a.channel = j.channel AND a.line_id = j.line_id
WHERE j.channel = 'folder' GROUP BY j.log_date
