SELECT host, count(*) AS line_count,
       list_sort(list(epoch_us(append_time) - epoch_us(log_time)))[(count(*) + 1) // 2] / 1e6 AS median_seconds,
       CASE WHEN median_seconds > 30 THEN 'behind' WHEN median_seconds < -30 THEN 'ahead' ELSE 'ok' END
           AS verdict
FROM lines
WHERE host IS NOT NULL
GROUP BY host
