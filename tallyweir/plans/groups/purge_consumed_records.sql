WITH positions AS (
    SELECT group_id, topic, partition_id, max(committed_offset) AS reached FROM commits GROUP BY ALL
), judged AS (
    SELECT topic, partition_id, record_offset,
           bool_and(coalesce(reached > record_offset, false))
               AND coalesce(record_offset < next_offset, true)
               AND append_time < (SELECT max(append_time) FROM log_records) - INTERVAL 72 HOUR AS is_deleted
    FROM logs
    LEFT JOIN saved_offsets USING (topic, partition_id)
    LEFT JOIN (SELECT DISTINCT group_id, topic FROM commits) USING (topic)
    LEFT JOIN positions USING (group_id, topic, partition_id)
    GROUP BY topic, partition_id, record_offset, next_offset, append_time
)
SELECT topic, partition_id, count(*) FILTER (is_deleted) AS deleted_records,
       count(*) FILTER (NOT is_deleted) AS kept_records,
       min(record_offset) FILTER (NOT is_deleted) AS first_kept_offset
FROM judged
GROUP BY ALL
