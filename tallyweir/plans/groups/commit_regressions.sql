SELECT group_id, topic, partition_id, commit_time, committed_offset,
       max(committed_offset) OVER (
           PARTITION BY group_id, topic, partition_id ORDER BY commit_time
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
       ) AS previous_high,
       previous_high - committed_offset AS step_back
FROM commits
QUALIFY step_back > 0
