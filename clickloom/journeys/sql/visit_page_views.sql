-- The page views of every visit, each with its neighbours.
-- uses: visit_steps
SELECT uid, sid, step_no, page, lag(page) OVER visit AS previous_page, lead(page) OVER visit AS next_page,
       lead(access_time) OVER visit - access_time AS pause
FROM visit_steps WHERE is_page_view AND url IS NOT NULL WINDOW visit AS (PARTITION BY uid, sid ORDER BY step_no)
