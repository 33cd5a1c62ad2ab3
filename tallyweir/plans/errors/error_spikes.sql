WITH minutes AS (
    SELECT topic, log_minute, count(*) AS n FROM errors GROUP BY ALL
), history AS (
    SELECT *, coalesce(sum(n) OVER hour_before, 0) AS total, coalesce(sum(n * n) OVER hour_before, 0) AS squares
    FROM minutes
    WINDOW hour_before AS (
        PARTITION BY topic ORDER BY log_minute
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
SELECT topic, log_minute AS log_time, n AS log_count, total / 60 AS baseline_mean,
       sqrt((60 * squares - total * total) / 3600) AS baseline_stddev
FROM history
WHERE n >= 5 AND 60 * n > total AND (60 * n - total) * (60 * n - total) > 9 * (60 * squares - total * total)
