SELECT topic, word, count(*) AS word_count
FROM words LEFT JOIN saved_offsets USING (topic, partition_id)
WHERE coalesce(record_offset >= next_offset, true)
GROUP BY ALL
