SELECT host, topic, partition_id, record_offset, append_time, log_time, log_level
FROM lines
WHERE host IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY host ORDER BY append_time DESC, topic DESC, partition_id DESC, record_offset DESC
) = 1
