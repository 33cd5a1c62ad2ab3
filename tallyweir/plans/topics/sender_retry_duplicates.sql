WITH linked AS (
    SELECT topic, partition_id, record_offset, record_key, payload,
           lag(record_offset) OVER same_content AS previous_offset,
           coalesce(abs(epoch_us(append_time) - epoch_us(lag(append_time) OVER same_content)) <= 60e6, false)
               AS is_retry
    FROM logs
    WHERE size > 0
    WINDOW same_content AS (PARTITION BY topic, partition_id, record_key, payload ORDER BY record_offset)
)
SELECT topic, partition_id, record_offset, previous_offset,
       max(record_offset) FILTER (NOT is_retry) OVER (
           PARTITION BY topic, partition_id, record_key, payload ORDER BY record_offset
       ) AS original_offset
FROM linked
QUALIFY is_retry
