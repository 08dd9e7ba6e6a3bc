-- The stored events with the values that many definitions derive from them.
SELECT *, CAST(epoch_ms(access_time) AS DATE) AS event_date,
       coalesce(sid, 'unknown') AS sid_label,
       CASE platform WHEN 'all' THEN '(all)' ELSE coalesce(platform, 'unknown') END AS platform_label,
       CASE province WHEN 'all' THEN '(all)' ELSE province END AS province_label,
       CASE city WHEN 'all' THEN '(all)' ELSE city END AS city_label,
       event_name IN ('e_pv', 'e_bp') AS is_page_view,
       CASE WHEN regexp_full_match(product_id, '[0-9]{1,18}') THEN try_cast(product_id AS BIGINT) END AS product,
       regexp_extract(url, '^[^?#]*') AS page,
       translate(regexp_extract(referrer, '^https?://([^/:?#]*)', 1),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS referrer_host
FROM event_log
