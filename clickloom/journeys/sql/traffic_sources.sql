-- uses: visit_steps
SELECT event_date,
       CASE WHEN referrer IS NULL THEN '(direct)' WHEN referrer_host = 'shop.example' THEN '(internal)'
            WHEN referrer_host = '' THEN '(other)' ELSE referrer_host END AS traffic_source,
       count(*) AS visits, count(DISTINCT uid) AS visitors, count(*) FILTER (steps = 1) AS bounces,
       count(*) FILTER (has_add) AS cart_visits
FROM visit_steps
JOIN (SELECT uid, sid, count(*) AS steps, bool_or(event_name = 'e_ad') AS has_add FROM visit_steps GROUP BY 1, 2)
USING (uid, sid) WHERE step_no = 1 GROUP BY 1, 2
