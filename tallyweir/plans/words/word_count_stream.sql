SELECT time_bucket(INTERVAL 2 SECOND, append_time) AS batch_time, word, count(*) AS word_count
FROM words
GROUP BY ALL
