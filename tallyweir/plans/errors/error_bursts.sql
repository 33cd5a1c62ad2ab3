WITH raised AS (
    SELECT * FROM (SELECT topic, log_minute, count(*) AS n FROM errors GROUP BY ALL)
    QUALIFY n > 2 * avg(n) OVER (PARTITION BY topic)
), starts AS (
    SELECT topic, log_minute AS burst_start FROM raised
    EXCEPT
    SELECT topic, log_minute + INTERVAL 1 MINUTE FROM raised
)
SELECT raised.topic, burst_start, max(log_minute) AS burst_end, sum(n)::BIGINT AS log_count,
       max(n) AS peak_count, first(log_minute ORDER BY n DESC, log_minute) AS peak_time
FROM raised ASOF JOIN starts ON raised.topic = starts.topic AND log_minute >= burst_start
GROUP BY ALL
