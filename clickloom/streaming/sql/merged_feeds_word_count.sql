-- uses: feed_words
SELECT received_ms // 2000 * 2000 AS batch_start, word, count(*) AS word_count
FROM feed_words WHERE feed IN ('socket_1', 'socket_2', 'socket_3') GROUP BY 1, 2
