-- uses: topic_events
SELECT event_date, country, province, product AS product_id,
       CAST(row_number() OVER (PARTITION BY event_date, country, province ORDER BY count(*) DESC, product) AS INTEGER)
           AS rank_no,
       count(*) AS view_count
FROM topic_events WHERE event_name = 'e_bp' AND product IS NOT NULL GROUP BY 1, 2, 3, 4 QUALIFY rank_no <= 3
