-- uses: visit_steps, search_terms
SELECT term, count(*) AS searches, count(*) FILTER (next_name = 'e_bp') AS product_clicks,
       count(*) FILTER (next_name = 'e_s') AS refinements, count(*) FILTER (next_name IS NULL) AS exits,
       searches - product_clicks - refinements - exits AS other_moves
FROM (SELECT row_key, lead(event_name) OVER (PARTITION BY uid, sid ORDER BY step_no) AS next_name FROM visit_steps)
JOIN search_terms USING (row_key) GROUP BY term
