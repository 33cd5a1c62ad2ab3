SELECT topic, partition_id, coalesce(next_offset, 0) AS start_offset,
       CASE WHEN next_offset IS NULL THEN 'new' WHEN latest_offset IS NULL THEN 'unlisted' ELSE 'saved' END
           AS origin
FROM topic_partitions FULL JOIN saved_offsets USING (topic, partition_id)
