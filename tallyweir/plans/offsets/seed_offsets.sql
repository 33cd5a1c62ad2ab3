SELECT topic, partition_id, next_offset, false AS seeded FROM saved_offsets
UNION ALL
SELECT topic, partition_id, from_offset, true
FROM pending_ranges ANTI JOIN saved_offsets USING (topic, partition_id)
