-- uses: topic_events
SELECT event_date, count(DISTINCT uid) AS visitors,
       count(DISTINCT uid) FILTER (event_date = first_date AND NOT is_known) AS new_visitors,
       visitors - new_visitors AS returning_visitors
FROM (
    SELECT uid, event_date, min(event_date) OVER (PARTITION BY uid) AS first_date,
           uid IN (SELECT uid FROM event_log) AS is_known
    FROM topic_events
) GROUP BY event_date
