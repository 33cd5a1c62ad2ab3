WITH positions AS (
    SELECT group_id, topic, partition_id, max(committed_offset) AS next_offset FROM commits GROUP BY ALL
), judged AS (
    SELECT *, coalesce(record_offset >= next_offset, true) AS is_unread
    FROM decoded
    JOIN (SELECT DISTINCT group_id, topic FROM commits) USING (topic)
    LEFT JOIN positions USING (group_id, topic, partition_id)
)
SELECT group_id, topic, partition_id, next_offset, max(record_offset) + 1 AS end_offset,
       count(*) FILTER (is_unread) AS unread_records,
       coalesce(sum(size) FILTER (is_unread), 0)::BIGINT AS unread_bytes,
       min(append_time) FILTER (is_unread) AS oldest_unread_time
FROM judged
GROUP BY ALL
