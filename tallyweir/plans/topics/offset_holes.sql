SELECT topic, partition_id, lag(record_offset) OVER in_order + 1 AS from_offset, record_offset AS until_offset,
       until_offset - from_offset AS missing_offsets,
       lag(append_time) OVER in_order AS time_before, append_time AS time_after
FROM decoded
WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY record_offset)
QUALIFY missing_offsets > 0
