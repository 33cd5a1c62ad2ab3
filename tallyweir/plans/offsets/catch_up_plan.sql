WITH backlog AS (
    SELECT topic, partition_id, record_offset, size, coalesce(next_offset, 0) AS start,
           (row_number() OVER (PARTITION BY topic, partition_id ORDER BY record_offset) + 99) // 100
               AS batch_number
    FROM logs LEFT JOIN saved_offsets USING (topic, partition_id)
    WHERE record_offset >= start
), batches AS (
    SELECT topic, partition_id, batch_number, start, max(record_offset) + 1 AS until_offset,
           count(*) AS record_count, sum(size)::BIGINT AS payload_bytes
    FROM backlog GROUP BY ALL
)
SELECT topic, partition_id, batch_number,
       coalesce(lag(until_offset) OVER (PARTITION BY topic, partition_id ORDER BY batch_number), start)
           AS from_offset,
       until_offset, record_count, payload_bytes
FROM batches
