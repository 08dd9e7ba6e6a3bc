-- uses: active_days, calendar_days
SELECT day AS event_date, count(DISTINCT uid) FILTER (a.event_date = day) AS dau,
       count(DISTINCT uid) FILTER (a.event_date > day - 7) AS wau, count(DISTINCT uid) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM calendar_days LEFT JOIN active_days a ON a.event_date BETWEEN day - 29 AND day GROUP BY day
