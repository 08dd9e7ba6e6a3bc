WITH lines AS (
    SELECT doc_id, source, count(*) OVER (PARTITION BY source) AS host_pages,
           unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS line_pages,
           content <> '' AND line_pages >= 5 AND 100 * line_pages > 2 * host_pages AS dropped
    FROM trimmed
)
SELECT doc_id, d.source,
       CASE WHEN count(line) > 0
           THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') END AS text,
       count(line) AS n_lines, count(*) FILTER (dropped) AS n_dropped
FROM documents d LEFT JOIN judged USING (doc_id) GROUP BY doc_id, d.source
