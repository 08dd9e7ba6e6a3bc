-- uses: daily_log_etl
WITH views AS (
    SELECT event_date, country, CASE province WHEN 'all' THEN '(all)' ELSE province END AS province,
           CASE city WHEN 'all' THEN '(all)' ELSE city END AS city, try_cast(product_id AS BIGINT) AS product
    FROM daily_log_etl WHERE event_name = 'e_bp' AND regexp_full_match(product_id, '[0-9]{1,18}')
)
SELECT event_date, country, province, product AS product_id, count(*) AS browser_product_count,
       string_agg(DISTINCT city, ',' ORDER BY city) AS city_infos
FROM views GROUP BY 1, 2, 3, 4
QUALIFY row_number() OVER (PARTITION BY event_date, country, province ORDER BY count(*) DESC, product) <= 3
