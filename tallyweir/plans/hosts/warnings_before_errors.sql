SELECT e.topic, e.partition_id, e.record_offset, e.host, e.log_time,
       count(w.log_time) AS warn_count, max(w.log_time) AS last_warn_time
FROM errors AS e
LEFT JOIN (SELECT host, log_time FROM lines WHERE log_level = 'WARN') AS w
       ON w.host = e.host AND w.log_time BETWEEN e.log_time - INTERVAL 300 SECOND AND e.log_time
WHERE e.host IS NOT NULL
GROUP BY ALL
