SELECT batch_time, record_count, coalesce(distinct_words, 0) AS distinct_words, coalesce(total_words, 0) AS total_words
FROM (SELECT time_bucket(INTERVAL 2 SECOND, append_time) AS batch_time, count(*) AS record_count FROM texts GROUP BY 1)
LEFT JOIN (
    SELECT time_bucket(INTERVAL 2 SECOND, append_time) AS batch_time,
           count(DISTINCT word) AS distinct_words, count(*) AS total_words
    FROM words GROUP BY 1
) USING (batch_time)
