WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT topic, partition_id, record_offset, record_key, log_time,
           list_filter(pieces, lambda p: starts_with(p, 'req='))[1] AS request,
           row_number() OVER (ORDER BY topic, partition_id, record_offset) AS id
    FROM errors
), links AS (
    SELECT id AS a, min(id) OVER (PARTITION BY request) AS b FROM numbered WHERE request IS NOT NULL
    UNION
    SELECT id, lag(id) OVER in_time FROM numbered WHERE record_key IS NOT NULL
    WINDOW in_time AS (PARTITION BY record_key ORDER BY log_time, id)
    QUALIFY log_time <= lag(log_time) OVER in_time + INTERVAL 10 SECOND
), neighbours AS MATERIALIZED (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), labels(id, label) USING KEY (id) AS (
    SELECT id, id FROM numbered
    UNION ALL
    SELECT b, min(changed.label)
    FROM labels AS changed
    JOIN neighbours ON a = changed.id
    JOIN recurring.labels AS known ON known.id = b AND changed.label < known.label
    GROUP BY b
)
SELECT arg_min(topic, id) AS topic, arg_min(partition_id, id) AS partition_id,
       arg_min(record_offset, id) AS record_offset, count(*) AS line_count,
       count(DISTINCT record_key) AS host_count, min(log_time) AS first_time, max(log_time) AS last_time
FROM numbered JOIN labels USING (id)
GROUP BY label
HAVING line_count > 1
