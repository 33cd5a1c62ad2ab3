WITH waits AS (
    SELECT readers.group_id, logs.topic, (epoch_us(min(commit_time)) - epoch_us(append_time)) / 1e6 AS wait
    FROM logs
    JOIN (SELECT DISTINCT group_id, topic FROM commits) AS readers USING (topic)
    LEFT JOIN commits
           ON commits.group_id = readers.group_id AND commits.topic = logs.topic
          AND commits.partition_id = logs.partition_id AND committed_offset > record_offset
    GROUP BY readers.group_id, logs.topic, logs.partition_id, record_offset, append_time
)
SELECT group_id, topic, count(wait) AS covered_records, count(*) - count(wait) AS waiting_records,
       avg(wait) AS mean_seconds,
       (list(wait ORDER BY wait) FILTER (wait IS NOT NULL))[(95 * count(wait) + 99) // 100] AS p95_seconds,
       max(wait) AS max_seconds
FROM waits
GROUP BY group_id, topic
