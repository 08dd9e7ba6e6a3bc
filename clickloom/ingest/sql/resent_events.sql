-- uses: accepted_line_parameters
SELECT access_time, uid, event_name, count(*) AS copies, min(log_date) AS first_folder, max(log_date) AS last_folder,
       count(DISTINCT (ip, params)) > 1 AS copies_differ
FROM accepted_line_parameters GROUP BY 1, 2, 3 HAVING count(*) > 1
