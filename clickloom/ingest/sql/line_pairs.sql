-- The well-formed name=value pairs of each line, still encoded.
-- uses: line_fields
WITH requests AS (
    SELECT channel, line_id, string_split(rtrim(fields[4], '?'), '?') AS request
    FROM line_fields WHERE len(fields) = 4
), pieces AS (
    SELECT channel, line_id, unnest(string_split(request[2], '&')) AS pair,
           generate_subscripts(string_split(request[2], '&'), 1) AS pair_no
    FROM requests WHERE len(request) = 2
)
SELECT channel, line_id, pair_no, string_split(rtrim(pair, '='), '=') AS sides,
       contains(regexp_replace(pair, '%[0-9A-Fa-f]{2}', '', 'g'), '%') AS is_broken
FROM pieces
WHERE len(sides) = 2 AND regexp_matches(sides[1], '[^[:space:]]') AND regexp_matches(sides[2], '[^[:space:]]')
