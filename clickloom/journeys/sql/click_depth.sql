-- uses: stored_events
WITH RECURSIVE links AS (
    SELECT DISTINCT regexp_extract(referrer, '^[^?#]*') AS from_page, page
    FROM stored_events WHERE is_page_view AND url IS NOT NULL
), reached(page, depth, parent_page) USING KEY (page) AS (
    SELECT DISTINCT page, 0, CAST(NULL AS VARCHAR) FROM links WHERE page = 'https://shop.example/'
    UNION ALL
    SELECT l.page, min(r.depth) + 1, min(r.page) FROM reached r JOIN links l ON l.from_page = r.page
    WHERE l.page NOT IN (SELECT page FROM recurring.reached) GROUP BY l.page
)
SELECT page, depth, parent_page FROM (SELECT DISTINCT page FROM links) LEFT JOIN reached USING (page)
