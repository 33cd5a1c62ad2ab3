WITH targeted AS (
    SELECT topic, partition_id, record_offset, append_time,
           unnest((SELECT list(DISTINCT append_time::DATE::TIMESTAMP) FROM log_records)) AS target_time
    FROM logs
), started AS (
    SELECT *, coalesce(min(record_offset) FILTER (append_time >= target_time) OVER target,
                       max(record_offset) OVER target + 1) AS start_offset
    FROM targeted
    WINDOW target AS (PARTITION BY topic, partition_id, target_time)
)
SELECT topic, partition_id, target_time, start_offset,
       count(*) FILTER (record_offset >= start_offset) AS replay_records
FROM started
GROUP BY ALL
