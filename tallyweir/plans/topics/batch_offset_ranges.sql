SELECT time_bucket(INTERVAL 5 SECOND, append_time) AS batch_time, topic, partition_id,
       min(record_offset) AS from_offset, max(record_offset) + 1 AS until_offset, count(*) AS record_count
FROM logs
GROUP BY ALL
