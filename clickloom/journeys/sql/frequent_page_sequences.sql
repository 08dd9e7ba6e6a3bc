-- uses: visit_page_views
WITH total AS (
    SELECT greatest(3, count(DISTINCT (uid, sid)) / 500) AS support FROM visit_page_views
), views AS (
    SELECT dense_rank() OVER (ORDER BY uid, sid) AS visit, step_no, page FROM visit_page_views
    QUALIFY count(*) OVER (PARTITION BY page) >= (FROM total)
), pairs AS (
    SELECT a.visit, a.page AS first_page, b.page AS second_page, min(b.step_no) AS step_no
    FROM views a JOIN views b ON b.visit = a.visit AND b.step_no > a.step_no GROUP BY 1, 2, 3
)
SELECT first_page, second_page, third_page, count(DISTINCT visit) AS visits FROM (
    SELECT p.visit, first_page, second_page, c.page AS third_page
    FROM pairs p JOIN views c ON c.visit = p.visit AND c.step_no > p.step_no
    UNION ALL
    SELECT visit, first_page, second_page, NULL FROM pairs
) GROUP BY 1, 2, 3 HAVING visits >= (FROM total)
