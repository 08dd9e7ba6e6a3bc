-- uses: active_days, calendar_days
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_offset, count(*) AS cohort_size,
       count(a.uid) AS retained_users, retained_users / cohort_size AS retention
FROM (SELECT uid, min(event_date) AS cohort_date FROM active_days GROUP BY uid) c
JOIN calendar_days ON day >= cohort_date
LEFT JOIN active_days a ON a.uid = c.uid AND a.event_date = day
GROUP BY 1, 2
