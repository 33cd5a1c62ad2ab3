SELECT job_name, log_minute AS log_time, count(DISTINCT (topic, partition_id, record_offset)) AS true_count,
       count(*) AS added_count
FROM errors JOIN entries USING (topic, partition_id)
WHERE record_offset >= from_offset AND record_offset < until_offset
GROUP BY job_name, log_minute
HAVING added_count > true_count
