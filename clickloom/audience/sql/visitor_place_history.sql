-- uses: event_store_merge
WITH moves AS (
    SELECT *, [country, province, city] IS DISTINCT FROM lag([country, province, city]) OVER in_order AS moved
    FROM event_store_merge WINDOW in_order AS (PARTITION BY uid ORDER BY access_time, event_name)
), numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY uid ORDER BY access_time, event_name) AS stay_no FROM moves
)
SELECT uid, stay_no, country, province, city, min(access_time) AS valid_from,
       lead(min(access_time)) OVER (PARTITION BY uid ORDER BY stay_no) AS valid_to, count(*) AS event_count
FROM numbered GROUP BY uid, stay_no, country, province, city
