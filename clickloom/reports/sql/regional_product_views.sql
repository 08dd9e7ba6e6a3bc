-- uses: stored_events
SELECT event_date, country, province_label AS province, c.city, product AS product_id, count(*) AS view_count,
       string_agg(DISTINCT city_label, ',' ORDER BY city_label) AS city_infos
FROM stored_events, unnest([city_label, 'all']) c(city)
WHERE event_name = 'e_bp' AND product IS NOT NULL GROUP BY 1, 2, 3, 4, 5
