-- uses: visit_page_views
WITH routes AS (
    SELECT uid, sid, string_agg(page, ' > ' ORDER BY step_no) AS route
    FROM visit_page_views WHERE page IS DISTINCT FROM previous_page GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT route, CAST(row_number() OVER (ORDER BY count(*) DESC, route) AS INTEGER) AS rank_no, count(*) AS visits,
       count(event_name) AS cart_visits
FROM routes LEFT JOIN (SELECT DISTINCT uid, sid, event_name FROM event_log WHERE event_name = 'e_ad') USING (uid, sid)
GROUP BY route QUALIFY rank_no <= 100
