-- uses: visit_steps
WITH RECURSIVE views AS (
    SELECT page, lead(event_name) OVER visit AS next_name, lead(page) OVER visit AS next_page
    FROM visit_steps WHERE is_page_view AND url IS NOT NULL OR event_name = 'e_ad'
    WINDOW visit AS (PARTITION BY uid, sid ORDER BY step_no) QUALIFY event_name <> 'e_ad'
), chances(steps, page, view_count, chance) AS (
    SELECT 0, page, count(*), CAST(0 AS DOUBLE) FROM views GROUP BY page
    UNION ALL
    SELECT own.steps + 1, v.page, count(*), avg(CASE next_name WHEN 'e_ad' THEN 1 ELSE coalesce(onward.chance, 0) END)
    FROM views v JOIN chances own ON own.page = v.page LEFT JOIN chances onward ON onward.page = v.next_page
    WHERE own.steps < 10 GROUP BY 1, 2
)
SELECT page, view_count, chance AS cart_probability FROM chances WHERE steps = 10
