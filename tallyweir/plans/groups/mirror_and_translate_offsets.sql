SELECT group_id, topic, partition_id, committed_offset,
       count(*) FILTER (record_offset < committed_offset) AS mirror_offset,
       min(record_offset) FILTER (record_offset >= committed_offset) AS source_offset
FROM (SELECT DISTINCT group_id, topic, partition_id, committed_offset FROM commits
      WHERE topic IN (SELECT topic FROM log_records))
LEFT JOIN (SELECT DISTINCT topic, partition_id, record_offset FROM log_records) USING (topic, partition_id)
GROUP BY group_id, topic, partition_id, committed_offset
