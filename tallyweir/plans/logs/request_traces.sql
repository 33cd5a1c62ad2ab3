SELECT request, count(*) AS line_count, count(*) FILTER (log_level = 'ERROR') AS error_count,
       count(DISTINCT record_key) AS host_count, min(log_time) AS first_time, max(log_time) AS last_time,
       first(topic ORDER BY log_time, topic) FILTER (log_level = 'ERROR') AS first_error_topic
FROM (SELECT *, list_filter(pieces, lambda piece: starts_with(piece, 'req='))[1] AS request FROM lines)
WHERE request IS NOT NULL
GROUP BY request
