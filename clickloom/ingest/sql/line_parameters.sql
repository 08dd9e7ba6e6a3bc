-- The decoded parameters of each line. Text with invalid bytes is decoded one UTF-8 sequence at a time.
-- uses: line_pairs
WITH decoded AS (
    SELECT channel, line_id, pair_no, list_transform(sides, lambda side: coalesce(
        try(url_decode(replace(side, '+', ' '))),
        array_to_string(list_transform(
            regexp_extract_all(replace(side, '+', ' '),
                '(?is)%(?:C[2-9A-F]|D.)%[89AB].'
                || '|%(?:E0%[AB]|ED%[89]|E[1-9ABCEF]%[89AB]).(?:%[89AB].)?'
                || '|%(?:F0%[9AB]|F4%8|F[123]%[89AB]).(?:%[89AB].){0,2}'
                || '|%..|[^%]+'),
            lambda piece: coalesce(try(url_decode(piece)), chr(65533))), ''))) AS sides
    FROM line_pairs WHERE NOT is_broken
)
SELECT channel, line_id, sides[1] AS param_name, arg_max(sides[2], pair_no) AS param_value
FROM decoded GROUP BY ALL
