SELECT topic, log_minute AS log_time, count(*) AS line_count,
       count(*) FILTER (log_level = 'WARN') AS warn_count,
       count(*) FILTER (log_level = 'ERROR') AS error_count,
       count(*) FILTER (log_level = 'FATAL') AS fatal_count,
       error_count / line_count AS error_rate
FROM lines
GROUP BY topic, log_minute
