WITH seconds AS (
    SELECT host, log_time, count(*) AS n FROM errors WHERE host IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, log_time > lag(log_time) OVER (PARTITION BY host ORDER BY log_time) + INTERVAL 300 SECOND AS opens
    FROM seconds
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host ORDER BY log_time) AS session FROM marked
)
SELECT host, min(log_time) AS session_start, max(log_time) AS session_end, sum(n)::BIGINT AS log_count
FROM numbered
GROUP BY host, session
