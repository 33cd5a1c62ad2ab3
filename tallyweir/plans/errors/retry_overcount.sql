SELECT log_minute AS log_time, count(*) AS log_count, count(*) FILTER (abs(pause) <= 60e6) AS retry_count,
       log_count - retry_count AS true_count
FROM (
    SELECT log_minute, epoch_us(append_time) - epoch_us(lag(append_time) OVER same_content) AS pause
    FROM errors
    WINDOW same_content AS (PARTITION BY topic, partition_id, record_key, payload ORDER BY record_offset)
)
GROUP BY log_minute
HAVING retry_count > 0
