WITH minutes AS (
    SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 1 MINUTE)) AS log_minute
    FROM (SELECT DISTINCT log_time::DATE::TIMESTAMP AS day FROM errors)
), dense AS (
    SELECT log_minute, count(log_level) AS n FROM minutes LEFT JOIN errors USING (log_minute) GROUP BY ALL
)
SELECT log_minute AS log_time, n AS log_count,
       (sum(n) OVER (PARTITION BY log_minute::DATE ORDER BY log_minute))::BIGINT AS day_total,
       sum(n) OVER (ORDER BY log_minute RANGE INTERVAL 14 MINUTE PRECEDING) / 15 AS moving_mean
FROM dense
