SELECT log_time, sum(log_count)::BIGINT AS log_count
FROM (
    SELECT log_time, log_count FROM stored_totals
    UNION ALL
    SELECT log_minute, 1
    FROM errors
    JOIN saved_offsets USING (topic, partition_id)
    LEFT JOIN topic_partitions USING (topic, partition_id)
    WHERE record_offset >= next_offset AND coalesce(next_offset >= earliest_offset, true)
)
GROUP BY log_time
