SELECT topic, log_minute - to_minutes(back) AS window_start, count(*) AS log_count,
       count(DISTINCT record_key) AS host_count
FROM (SELECT topic, log_minute, record_key, unnest(range(5)) AS back FROM errors)
GROUP BY ALL
