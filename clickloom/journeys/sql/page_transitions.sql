-- uses: visit_page_views
SELECT page AS from_page, next_page AS to_page, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY page) AS move_share
FROM visit_page_views WHERE page <> next_page GROUP BY 1, 2
