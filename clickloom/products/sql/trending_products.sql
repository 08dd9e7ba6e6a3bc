-- uses: stored_events
WITH daily AS (
    SELECT event_date, product AS product_id, count(*) AS view_count
    FROM stored_events WHERE event_name = 'e_bp' AND product IS NOT NULL GROUP BY 1, 2
), compared AS (
    SELECT d.event_date, d.product_id, d.view_count, CAST(coalesce(sum(p.view_count), 0) AS BIGINT) AS previous_views,
           7 * d.view_count - previous_views AS gain
    FROM daily d LEFT JOIN daily p ON p.product_id = d.product_id AND d.event_date - p.event_date BETWEEN 1 AND 7
    GROUP BY 1, 2, 3
)
SELECT event_date, product_id,
       CAST(row_number() OVER (PARTITION BY event_date ORDER BY gain DESC, product_id) AS INTEGER) AS rank_no,
       view_count, previous_views, gain
FROM compared WHERE gain > 0 AND event_date >= (SELECT min(event_date) + 7 FROM stored_events) QUALIFY rank_no <= 10
