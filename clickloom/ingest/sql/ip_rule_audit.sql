-- uses: judged_rules
WITH valid AS (
    SELECT * FROM judged_rules WHERE fault IS NULL
), overlapping AS (
    SELECT a.line_no FROM valid a JOIN valid b ON a.start_ip <= b.end_ip AND b.start_ip <= a.end_ip
    GROUP BY ALL HAVING count(*) > 1
)
SELECT line_no, CASE WHEN line_no IN (FROM overlapping) THEN 'overlap' ELSE 'ok' END AS status,
       start_ip, end_ip, country, province, city
FROM valid
UNION ALL BY NAME
SELECT line_no, fault AS status FROM judged_rules WHERE fault IS NOT NULL
