SELECT topic, log_time::DATE AS log_date, log_level, count(*) AS line_count,
       min(log_time) AS first_time, max(log_time) AS last_time
FROM lines
GROUP BY ALL
