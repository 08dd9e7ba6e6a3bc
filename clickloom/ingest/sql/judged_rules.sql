-- Every line of the address range file with its values and, if it is invalid, the fault.
SELECT line_no, try_cast(fields[3] AS BIGINT) AS start_ip, try_cast(fields[4] AS BIGINT) AS end_ip,
       fields[6] AS country, fields[7] AS province, fields[8] AS city,
       CASE WHEN len(fields) < 8 OR NOT regexp_full_match(fields[3], '[0-9]{1,10}')
                 OR NOT regexp_full_match(fields[4], '[0-9]{1,10}') THEN 'malformed'
            WHEN start_ip > end_ip OR end_ip > 4294967295 THEN 'bad_range' END AS fault
FROM (SELECT line_no, string_split(rtrim(line, '|'), '|') AS fields FROM ip_rules)
