-- The normalised term of every search that has one.
SELECT row_key, trim(regexp_replace(lower(keyword), '[[:space:]]+', ' ', 'g'), ' ') AS term
FROM event_log WHERE event_name = 'e_s' AND term <> ''
