-- uses: area_top_products
SELECT calendar, country, province, city, product_id, browser_product_count, city_infos
FROM stored_top_products
JOIN dimension_date d ON d.id = date_dimension_id JOIN dimension_location l ON l.id = location_dimension_id
WHERE calendar NOT IN (SELECT CAST(event_date AS VARCHAR) FROM stored_events)
UNION ALL
SELECT CAST(event_date AS VARCHAR), country, province, 'all', product_id, browser_product_count, city_infos
FROM area_top_products
