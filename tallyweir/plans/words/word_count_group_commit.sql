WITH positions AS (
    SELECT topic, partition_id, max(committed_offset) AS next_offset
    FROM commits WHERE group_id = 'word_count' GROUP BY ALL
)
SELECT word, count(*) AS word_count
FROM words LEFT JOIN positions USING (topic, partition_id)
WHERE coalesce(record_offset >= next_offset, true)
GROUP BY word
