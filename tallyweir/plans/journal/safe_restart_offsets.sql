WITH edges AS (
    SELECT job_name, topic, partition_id, from_offset AS edge FROM entries
    UNION
    SELECT job_name, topic, partition_id, until_offset FROM entries WHERE from_offset < until_offset
), stretches AS (
    SELECT job_name, topic, partition_id, edge, bool_or(edge >= from_offset AND edge < until_offset) AS is_held,
           lead(edge) OVER (PARTITION BY job_name, topic, partition_id ORDER BY edge) - edge AS width,
           min(edge) FILTER (NOT is_held) OVER (PARTITION BY job_name, topic, partition_id) AS safe_offset
    FROM edges JOIN entries USING (job_name, topic, partition_id)
    GROUP BY job_name, topic, partition_id, edge
)
SELECT job_name, topic, partition_id, min(edge) AS first_offset, safe_offset,
       coalesce(sum(width) FILTER (is_held), 0)::BIGINT AS held_offsets,
       coalesce(sum(width) FILTER (is_held AND edge > safe_offset), 0)::BIGINT AS redo_offsets
FROM stretches
GROUP BY ALL
