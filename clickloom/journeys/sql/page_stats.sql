-- uses: visit_page_views
SELECT page, count(*) AS view_count, count(DISTINCT uid) AS visitors,
       count(*) FILTER (previous_page IS NULL) AS entries,
       count(*) FILTER (next_page IS NULL) AS exits, count(*) FILTER (pause <= 1800000) AS timed_views,
       avg(pause / 1000) FILTER (pause <= 1800000) AS mean_dwell_seconds
FROM visit_page_views GROUP BY page
