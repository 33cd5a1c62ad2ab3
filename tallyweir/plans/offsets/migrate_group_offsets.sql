WITH positions AS (
    SELECT topic, partition_id, max(committed_offset) AS reached
    FROM commits WHERE group_id = 'alerting' GROUP BY ALL
)
SELECT topic, partition_id, greatest(saved.next_offset, reached) AS next_offset,
       CASE WHEN saved.next_offset IS NULL THEN 'inserted'
            WHEN reached > saved.next_offset THEN 'raised'
            ELSE 'kept' END AS merge_action
FROM saved_offsets AS saved FULL JOIN positions USING (topic, partition_id)
