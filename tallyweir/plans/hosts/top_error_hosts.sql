SELECT log_date, host, (row_number() OVER (PARTITION BY log_date ORDER BY n DESC, host))::INTEGER AS host_rank,
       n AS log_count, n / sum(n) OVER (PARTITION BY log_date) AS day_share
FROM (SELECT log_time::DATE AS log_date, host, count(*) AS n FROM errors WHERE host IS NOT NULL GROUP BY ALL)
QUALIFY host_rank <= 10
