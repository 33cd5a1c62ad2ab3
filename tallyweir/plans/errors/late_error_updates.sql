SELECT log_minute AS log_time, count(*) AS log_count,
       count(*) FILTER (append_time >= log_minute + INTERVAL 120 SECOND) AS late_count,
       count(*) FILTER (append_time < log_minute) AS early_count,
       count(DISTINCT time_bucket(INTERVAL 5 SECOND, append_time)) AS batch_count,
       max(append_time) AS settled_time
FROM errors
GROUP BY log_minute
