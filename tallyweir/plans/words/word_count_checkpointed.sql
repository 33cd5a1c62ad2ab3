SELECT time_bucket(INTERVAL 5 SECOND, append_time) AS batch_time, word, count(*) AS word_count
FROM words LEFT JOIN topic_partitions USING (topic, partition_id)
WHERE coalesce(record_offset >= latest_offset, true)
GROUP BY ALL
