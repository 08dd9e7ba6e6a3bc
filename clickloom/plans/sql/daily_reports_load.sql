-- uses: session_aggr_stat, stats_user, stats_device_location, area_top_products, event_counts
WITH wide AS (
    SELECT 'session_aggr_stat' AS report, * FROM session_aggr_stat
    UNION ALL BY NAME SELECT 'stats_user' AS report, * FROM stats_user
    UNION ALL BY NAME SELECT 'stats_device_location' AS report, * FROM stats_device_location
    UNION ALL BY NAME SELECT 'area_top_products' AS report, * FROM area_top_products
    UNION ALL BY NAME SELECT 'event_counts' AS report, * FROM event_counts
)
SELECT report, event_date, coalesce(platform, 'all') AS platform, coalesce(country, 'all') AS country,
       coalesce(province, 'all') AS province, coalesce(city, 'all') AS city,
       coalesce(event_name, CAST(product_id AS VARCHAR), 'all') AS item, measure, amount, city_infos
FROM wide UNPIVOT (amount FOR measure IN (
    COLUMNS(* EXCLUDE (report, event_date, platform, country, province, city, event_name, product_id, city_infos))))
