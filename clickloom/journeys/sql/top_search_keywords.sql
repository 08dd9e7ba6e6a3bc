-- uses: stored_events, search_terms
SELECT event_date, term,
       CAST(row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, term) AS INTEGER) AS rank_no,
       count(*) AS searches, count(DISTINCT uid) AS searchers
FROM stored_events JOIN search_terms USING (row_key) GROUP BY 1, 2 QUALIFY rank_no <= 20
