-- Every word of every text line.
SELECT * FROM (
    SELECT feed, epoch_us(received_at) // 1000 AS received_ms, unnest(string_split(line, ' ')) AS word FROM text_feed
) WHERE word <> ''
