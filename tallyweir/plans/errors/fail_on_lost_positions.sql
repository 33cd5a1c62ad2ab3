WITH checked AS (
    SELECT topic, partition_id, next_offset AS saved,
           coalesce(next_offset NOT BETWEEN earliest_offset AND latest_offset, false) AS out_of_range
    FROM saved_offsets LEFT JOIN topic_partitions USING (topic, partition_id)
    WHERE topic IN (SELECT topic FROM log_records)
),
runs AS (SELECT *, bool_or(out_of_range) OVER (PARTITION BY topic) AS failed FROM checked)
SELECT topic, partition_id, out_of_range, CASE WHEN failed THEN 'failed' ELSE 'completed' END AS outcome,
       coalesce(max(record_offset + 1) FILTER (NOT failed AND record_offset >= saved), saved) AS next_offset,
       count(log_time) FILTER (NOT failed AND record_offset >= saved) AS error_count
FROM runs
LEFT JOIN (SELECT topic, partition_id, record_offset FROM logs) USING (topic, partition_id)
LEFT JOIN (SELECT topic, partition_id, record_offset, log_time FROM errors) USING (topic, partition_id, record_offset)
GROUP BY topic, partition_id, out_of_range, failed, saved
