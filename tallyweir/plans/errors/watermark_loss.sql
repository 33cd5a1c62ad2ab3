WITH history AS (
    SELECT topic, log_level, log_minute, max(log_time) OVER earlier_batches AS seen,
           max(least(log_time, append_time)) OVER earlier_batches AS capped
    FROM lines
    WINDOW earlier_batches AS (
        PARTITION BY topic ORDER BY time_bucket(INTERVAL 5 SECOND, append_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 10 SECOND PRECEDING
    )
)
SELECT topic, delay_seconds, count(*) AS error_count,
       count(*) FILTER (log_minute + INTERVAL 1 MINUTE <= seen - to_seconds(delay_seconds)) AS dropped_count,
       count(*) FILTER (log_minute + INTERVAL 1 MINUTE <= capped - to_seconds(delay_seconds))
           AS dropped_if_capped
FROM (SELECT *, unnest([60, 600, 3600, 86400]) AS delay_seconds FROM history WHERE log_level = 'ERROR')
GROUP BY ALL
