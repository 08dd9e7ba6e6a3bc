-- uses: visit_products
WITH total AS (
    SELECT count(DISTINCT (uid, sid)) AS baskets FROM visit_products
), items AS (
    SELECT *, count(*) OVER (PARTITION BY product) / (FROM total) AS share FROM visit_products
    QUALIFY count(*) OVER (PARTITION BY product) >= greatest(3, (FROM total) / 1000)
), sets AS (
    SELECT [a.product, b.product] AS products, a.share * b.share AS expected
    FROM items a JOIN items b ON (b.uid, b.sid) = (a.uid, a.sid) AND b.product > a.product
    UNION ALL
    SELECT [a.product, b.product, c.product], a.share * b.share * c.share
    FROM items a JOIN items b ON (b.uid, b.sid) = (a.uid, a.sid) AND b.product > a.product
    JOIN items c ON (c.uid, c.sid) = (a.uid, a.sid) AND c.product > b.product
)
SELECT array_to_string(products, ',') AS product_set, CAST(len(products) AS INTEGER) AS set_size,
       count(*) AS basket_count, count(*) / (FROM total) / max(expected) AS lift
FROM sets GROUP BY products HAVING count(*) >= greatest(3, (FROM total) / 1000)
