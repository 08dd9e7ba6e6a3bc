-- uses: accepted_lines, line_parameters
WITH folders AS (
    SELECT log_date, count(*) AS folder_lines, lag(log_date) OVER (ORDER BY log_date) AS previous_date
    FROM accepted_lines WHERE channel = 'folder' GROUP BY log_date
), used AS (
    SELECT log_date, param_name, count(*) AS line_count, count(DISTINCT param_value) AS distinct_values
    FROM accepted_lines JOIN line_parameters USING (channel, line_id) WHERE channel = 'folder' GROUP BY ALL
), compared AS (
    SELECT f.log_date, param_name, folder_lines, bool_or(u.log_date < f.log_date) AS was_present,
           coalesce(max(line_count) FILTER (u.log_date = f.log_date), 0) AS line_count,
           coalesce(max(distinct_values) FILTER (u.log_date = f.log_date), 0) AS distinct_values
    FROM folders f JOIN used u ON u.log_date IN (f.log_date, f.previous_date) GROUP BY 1, 2, 3
)
SELECT log_date, param_name, line_count, distinct_values, line_count / folder_lines AS line_share,
       CASE WHEN line_count = 0 THEN 'gone' WHEN was_present THEN 'kept' ELSE 'new' END AS status
FROM compared
