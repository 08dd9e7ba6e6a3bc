-- uses: visit_products
SELECT a.product AS product_id, b.product AS other_product_id,
       CAST(row_number() OVER (PARTITION BY a.product ORDER BY count(*) DESC, b.product) AS INTEGER) AS rank_no,
       count(*) AS shared_visits, count(*) / max(a.visits) AS confidence
FROM (SELECT *, count(*) OVER (PARTITION BY product) AS visits FROM visit_products) a
JOIN visit_products b ON b.uid = a.uid AND b.sid = a.sid AND b.product <> a.product
GROUP BY 1, 2 HAVING count(*) >= 2 QUALIFY rank_no <= 5
