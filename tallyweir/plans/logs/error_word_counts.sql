SELECT topic, word, count(*) FILTER (log_level = 'ERROR') AS error_count,
       count(*) FILTER (log_level <> 'ERROR') AS other_count
FROM (SELECT topic, log_level, unnest(pieces) AS word FROM lines)
GROUP BY ALL
HAVING error_count > 0
