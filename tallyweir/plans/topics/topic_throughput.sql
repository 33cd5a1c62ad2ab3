WITH batched AS (
    SELECT topic, partition_id, size, time_bucket(INTERVAL 5 SECOND, append_time) AS batch_time,
           count(*) OVER (PARTITION BY topic, batch_time) AS batch_records
    FROM decoded
)
SELECT topic, date_trunc('hour', batch_time) AS hour_start, count(*) AS record_count,
       sum(size)::BIGINT AS payload_bytes, count(DISTINCT partition_id) AS active_partitions,
       max(batch_records) AS peak_records, first(batch_time ORDER BY batch_records DESC, batch_time) AS peak_time
FROM batched
GROUP BY ALL
