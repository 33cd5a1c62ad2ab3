WITH loads AS (
    SELECT topic, partition_id, count(*) AS record_count, sum(size)::BIGINT AS payload_bytes
    FROM logs GROUP BY ALL
), heaviest AS (
    SELECT topic, partition_id, host, count(*) AS n
    FROM logs
    WHERE record_key IS NOT NULL
    GROUP BY topic, partition_id, record_key, host
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY n DESC, record_key) = 1
)
SELECT topic, partition_id, record_count, payload_bytes,
       record_count / avg(record_count) OVER (PARTITION BY topic) AS load_ratio,
       host AS top_key, coalesce(n, 0) AS top_key_records
FROM loads LEFT JOIN heaviest USING (topic, partition_id)
