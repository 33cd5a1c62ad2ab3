SELECT *, bool_or(outcome IN ('conflict', 'missing')) OVER (PARTITION BY topic) AS batch_fails
FROM (
    SELECT topic, partition_id,
           CASE WHEN saved.next_offset = from_offset THEN until_offset ELSE saved.next_offset END AS next_offset,
           CASE WHEN saved.next_offset = from_offset THEN 'advanced'
                WHEN saved.next_offset <> from_offset THEN 'conflict'
                WHEN saved.next_offset IS NULL THEN 'missing'
                ELSE 'untouched' END AS outcome
    FROM saved_offsets AS saved FULL JOIN pending_ranges USING (topic, partition_id)
)
