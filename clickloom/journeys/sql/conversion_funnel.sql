-- uses: visit_steps
WITH visits AS (
    SELECT min(event_date) AS event_date, first(coalesce(platform, 'unknown') ORDER BY step_no) AS platform,
           string_agg(CASE event_name WHEN 'e_pv' THEN 'v' WHEN 'e_bp' THEN 'p' WHEN 'e_ad' THEN 'c' ELSE '' END, ''
                      ORDER BY step_no) AS stages
    FROM visit_steps GROUP BY uid, sid
)
SELECT event_date, platform, count(*) AS visits, count(*) FILTER (stages LIKE '%v%') AS page_visits,
       count(*) FILTER (stages LIKE '%v%p%') AS product_visits, count(*) FILTER (stages LIKE '%v%p%c%') AS cart_visits
FROM visits GROUP BY 1, 2
