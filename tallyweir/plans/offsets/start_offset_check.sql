SELECT topic, partition_id,
       CASE WHEN latest_offset IS NULL THEN 'unlisted'
            WHEN next_offset IS NULL THEN 'unsaved'
            WHEN start < earliest_offset THEN 'expired'
            WHEN start > latest_offset THEN 'ahead'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict <> 'unlisted' THEN greatest(earliest_offset - start, 0) END AS lost_offsets,
       CASE WHEN verdict <> 'unlisted' THEN greatest(latest_offset - greatest(start, earliest_offset), 0) END
           AS backlog_offsets
FROM (
    SELECT *, coalesce(next_offset, 0) AS start
    FROM topic_partitions FULL JOIN saved_offsets USING (topic, partition_id)
)
