WITH minutes AS (
    SELECT topic, log_minute, count(*) AS n FROM errors GROUP BY ALL
    UNION ALL
    SELECT '*', log_minute, count(*) FROM errors GROUP BY ALL
)
SELECT grain, date_trunc(grain, log_minute)::TIMESTAMP AS period_start, topic, sum(n)::BIGINT AS log_count,
       count(*) AS error_minutes, max(n) AS peak_minute_count
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM minutes)
GROUP BY ALL
