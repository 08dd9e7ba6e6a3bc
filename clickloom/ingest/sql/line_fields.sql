-- The pipe-separated fields of the lines in the log folders and on the topic.
SELECT *, string_split(rtrim(line, '|'), '|') AS fields
FROM (
    SELECT 'folder' AS channel, line_id, log_date, NULL AS shard_no, NULL AS broker_ms, line FROM access_log
    UNION ALL
    SELECT 'topic', message_id, NULL, shard_no, epoch_us(broker_time) // 1000, line FROM log_topic
)
