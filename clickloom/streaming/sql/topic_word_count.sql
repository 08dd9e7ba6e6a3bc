-- uses: feed_words
SELECT received_ms // 3000 * 3000 AS batch_start, word, count(*) AS word_count
FROM feed_words WHERE feed = 'topic' GROUP BY 1, 2
