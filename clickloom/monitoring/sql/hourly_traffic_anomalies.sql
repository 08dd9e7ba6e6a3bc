-- uses: stored_events, calendar_days
WITH hours AS (
    SELECT event_date, CAST(hour(epoch_ms(access_time)) AS INTEGER) AS hour_no, country, province, count(*) AS views
    FROM stored_events WHERE is_page_view GROUP BY ALL
), grid AS (
    SELECT day AS event_date, hour_no, country, province
    FROM calendar_days, (SELECT DISTINCT hour_no, country, province FROM hours)
), compared AS (
    SELECT event_date, hour_no, country, province, coalesce(views, 0) AS page_views,
           quantile_disc(coalesce(views, 0), 0.5) OVER (PARTITION BY hour_no, country, province ORDER BY event_date
                                                        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
    FROM grid LEFT JOIN hours USING (event_date, hour_no, country, province)
)
SELECT *, CASE WHEN page_views >= 3 * baseline + 10 THEN 'spike' WHEN baseline >= 3 * page_views + 10 THEN 'drop'
               ELSE 'normal' END AS status
FROM compared WHERE event_date >= (SELECT min(day) + 7 FROM calendar_days) AND (page_views > 0 OR baseline > 0)
