-- uses: accepted_lines
WITH messages AS (
    SELECT CAST(epoch_ms(broker_ms) AS DATE) AS arrival_date, t.shard_no, broker_ms - access_time AS lag,
           access_time < max(access_time) OVER (PARTITION BY t.shard_no ORDER BY broker_time
                                                RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS is_behind
    FROM accepted_lines JOIN log_topic t ON channel = 'topic' AND line_id = message_id
)
SELECT arrival_date, shard_no, count(*) AS message_count,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_ms,
       list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag_ms, max(lag) AS max_lag_ms,
       count(*) FILTER (lag > 3600000) AS over_one_hour, count(*) FILTER (is_behind) AS out_of_order
FROM messages GROUP BY 1, 2
