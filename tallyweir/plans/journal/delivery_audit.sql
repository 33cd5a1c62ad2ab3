WITH limits AS (
    SELECT job_name, topic, partition_id, max(until_offset) AS reached FROM entries GROUP BY ALL
), taken AS (
    SELECT job_name, topic, partition_id, record_offset, count(*) AS times
    FROM logs JOIN entries USING (topic, partition_id)
    WHERE record_offset >= from_offset AND record_offset < until_offset
    GROUP BY ALL
)
SELECT job_name, topic, partition_id,
       count(*) FILTER (times = 1) AS once_records,
       count(*) FILTER (times > 1) AS repeated_records,
       count(*) FILTER (times IS NULL AND record_offset < reached) AS skipped_records,
       count(*) FILTER (times IS NULL AND record_offset >= reached) AS waiting_records
FROM limits
LEFT JOIN logs USING (topic, partition_id)
LEFT JOIN taken USING (job_name, topic, partition_id, record_offset)
GROUP BY ALL
