WITH tallies AS (
    SELECT topic, partition_id, max(record_offset) + 1 AS reached, count(*) AS n,
           count(*) FILTER (log_level IS NULL) AS invalid, count(*) FILTER (log_level = 'ERROR') AS failed
    FROM logs
    LEFT JOIN lines USING (topic, partition_id, record_offset)
    LEFT JOIN saved_offsets USING (topic, partition_id)
    WHERE coalesce(record_offset >= next_offset, true)
    GROUP BY ALL
)
SELECT topic, partition_id, coalesce(reached, next_offset) AS next_offset, coalesce(n, 0) AS records_read,
       coalesce(invalid, 0) AS invalid_count, coalesce(failed, 0) AS error_count
FROM saved_offsets FULL JOIN tallies USING (topic, partition_id)
