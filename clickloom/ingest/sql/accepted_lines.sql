-- The usable lines, typed.
-- uses: judged_lines
SELECT * EXCLUDE (fields, reject_reason), fields[1] AS ip, try_cast(fields[2] AS BIGINT) AS access_time,
       CAST(epoch_ms(access_time) AS DATE) AS event_date,
       CASE WHEN regexp_full_match(product_id, '[0-9]{1,18}') THEN try_cast(product_id AS BIGINT) END AS product
FROM judged_lines WHERE reject_reason IS NULL
