-- Every line with its main values and, if it is unusable, the reason.
-- uses: line_fields, line_pairs, line_parameters
WITH named AS (
    SELECT channel, line_id,
           max(param_value) FILTER (param_name = 'uid') AS uid,
           max(param_value) FILTER (param_name = 'sid') AS sid,
           max(param_value) FILTER (param_name = 'en') AS event_name,
           max(param_value) FILTER (param_name = 'pl') AS platform,
           max(param_value) FILTER (param_name = 'pid') AS product_id,
           max(param_value) FILTER (param_name = 'url') AS url
    FROM line_parameters GROUP BY ALL
), broken AS (
    SELECT DISTINCT channel, line_id, is_broken FROM line_pairs WHERE is_broken
)
SELECT channel, line_id, log_date, shard_no, broker_ms, fields, uid, sid, event_name, platform, product_id, url,
       CASE WHEN line IS NULL OR NOT regexp_matches(line, '[^[:space:]]') THEN 'blank'
            WHEN len(fields) <> 4 THEN 'field_count'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{1,3}(\.[0-9]{1,3}){3}')
                 OR list_max(try_cast(string_split(fields[1], '.') AS INTEGER[])) > 255 THEN 'bad_ip'
            WHEN NOT regexp_full_match(fields[2], '[0-9]{1,13}') THEN 'bad_time'
            WHEN is_broken THEN 'bad_encoding'
            WHEN uid IS NULL OR event_name IS NULL THEN 'missing_field' END AS reject_reason
FROM line_fields LEFT JOIN named USING (channel, line_id) LEFT JOIN broken USING (channel, line_id)
