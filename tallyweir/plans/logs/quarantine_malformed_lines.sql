SELECT topic, partition_id, record_offset,
       CASE WHEN logs.payload IS NULL THEN 'null_payload'
            WHEN logs.size = 0 THEN 'empty_payload'
            WHEN stamped.log_time IS NULL THEN 'bad_time'
            WHEN headed.log_level IS NULL THEN 'no_level'
            ELSE 'line_break' END AS reason
FROM logs
LEFT JOIN stamped USING (topic, partition_id, record_offset)
LEFT JOIN headed USING (topic, partition_id, record_offset)
WHERE is_valid IS NOT true
