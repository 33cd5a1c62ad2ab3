SELECT log_minute AS log_time, count(*) FILTER (is_valid) AS strict_count,
       count(*) FILTER (NOT is_valid) AS multiline_count
FROM headed
WHERE log_level = 'ERROR'
GROUP BY log_minute
