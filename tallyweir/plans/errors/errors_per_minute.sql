SELECT log_minute AS log_time, count(*) AS log_count FROM errors GROUP BY log_minute
