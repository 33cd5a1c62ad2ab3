WITH checks AS (
    SELECT group_id, topic, unnest(
        (SELECT list(DISTINCT date_trunc('hour', append_time) + INTERVAL 1 HOUR) FROM log_records)
    ) AS check_time
    FROM (SELECT DISTINCT group_id, topic FROM commits)
), positions AS (
    SELECT group_id, topic, partition_id, check_time, max(committed_offset) AS next_offset
    FROM checks JOIN commits USING (group_id, topic)
    WHERE commit_time < check_time
    GROUP BY ALL
), judged AS (
    SELECT group_id, topic, partition_id, check_time,
           append_time < check_time AND coalesce(record_offset >= next_offset, true) AS is_unread
    FROM checks JOIN logs USING (topic) LEFT JOIN positions USING (group_id, topic, partition_id, check_time)
)
SELECT group_id, topic, check_time, count(*) FILTER (is_unread) AS unread_records,
       count(DISTINCT partition_id) FILTER (is_unread) AS lagging_partitions
FROM judged
GROUP BY ALL
