SELECT topic, partition_id, record_offset, host AS key_text, payload_text, append_time
FROM decoded
WHERE topic IN ('app_logs', 'db_logs', 'chat_text')
