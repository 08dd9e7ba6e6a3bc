-- uses: judged_lines
SELECT line_id, log_date, reject_reason FROM judged_lines WHERE channel = 'folder' AND reject_reason IS NOT NULL
