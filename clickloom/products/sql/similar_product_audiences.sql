-- uses: stored_events
WITH audiences AS (
    SELECT product, uid, count(*) OVER (PARTITION BY product) AS members
    FROM (SELECT DISTINCT product, uid FROM stored_events WHERE event_name = 'e_bp' AND product IS NOT NULL)
    QUALIFY members >= 3
)
SELECT a.product AS product_id, b.product AS other_product_id, count(*) AS shared_visitors,
       count(*) / (max(a.members + b.members) - count(*)) AS overlap_share
FROM audiences a JOIN audiences b ON b.uid = a.uid AND b.product > a.product GROUP BY 1, 2 HAVING overlap_share >= 0.5
