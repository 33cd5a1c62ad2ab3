SELECT job_name, batch_time, log_minute AS log_time, count(*) AS log_count
FROM errors JOIN entries USING (topic, partition_id)
WHERE record_offset >= from_offset AND record_offset < until_offset
GROUP BY job_name, batch_time, log_minute
