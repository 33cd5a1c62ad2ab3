SELECT topic, partition_id, record_offset, payload_text
FROM logs
JOIN saved_offsets USING (topic, partition_id)
LEFT JOIN topic_partitions USING (topic, partition_id)
WHERE record_offset >= next_offset AND coalesce(next_offset >= earliest_offset, true)
