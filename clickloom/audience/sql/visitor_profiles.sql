-- uses: stored_events
WITH favourites AS (
    SELECT uid, platform AS main_platform FROM event_log WHERE platform IS NOT NULL GROUP BY uid, platform
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY count(*) DESC, platform) = 1
)
SELECT uid, min(access_time) AS first_time, max(access_time) AS last_time, count(DISTINCT event_date) AS active_days,
       count(DISTINCT sid) AS session_count, count(*) AS event_count, count(*) FILTER (is_page_view) AS page_views,
       count(*) FILTER (event_name = 'e_ad') AS cart_adds,
       count(DISTINCT product) FILTER (event_name = 'e_bp') AS products_viewed, main_platform,
       last(country ORDER BY access_time, row_key) AS last_country,
       last(province ORDER BY access_time, row_key) AS last_province,
       last(city ORDER BY access_time, row_key) AS last_city
FROM stored_events LEFT JOIN favourites USING (uid) GROUP BY uid, main_platform
