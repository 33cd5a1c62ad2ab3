WITH outcomes AS (
    SELECT topic, CASE WHEN bool_or(next_offset <> from_offset) THEN 'rolled_back' ELSE 'committed' END AS outcome
    FROM pending_ranges LEFT JOIN saved_offsets USING (topic, partition_id)
    GROUP BY topic
), moved AS (
    SELECT topic, partition_id, until_offset AS next_offset, outcome
    FROM pending_ranges JOIN outcomes USING (topic)
    WHERE outcome = 'committed'
)
SELECT * FROM moved
UNION ALL
SELECT topic, partition_id, next_offset, coalesce(outcome, 'no_batch')
FROM (SELECT * FROM saved_offsets ANTI JOIN moved USING (topic, partition_id)) LEFT JOIN outcomes USING (topic)
