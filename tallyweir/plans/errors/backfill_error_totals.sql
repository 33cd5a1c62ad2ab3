SELECT log_time, log_count FROM stored_totals WHERE log_time::DATE <> DATE '2024-03-04'
UNION ALL
SELECT log_minute, count(*)
FROM errors JOIN saved_offsets USING (topic, partition_id)
WHERE record_offset < next_offset AND log_time::DATE = DATE '2024-03-04'
GROUP BY log_minute
