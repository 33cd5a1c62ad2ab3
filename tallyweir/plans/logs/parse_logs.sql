SELECT topic, partition_id, record_offset, log_time, log_level FROM lines
