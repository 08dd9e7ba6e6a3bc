-- uses: regional_product_views
SELECT event_date, country, province, product_id, view_count AS browser_product_count, city_infos
FROM regional_product_views WHERE city = 'all'
QUALIFY row_number() OVER (PARTITION BY event_date, country, province ORDER BY view_count DESC, product_id) <= 3
