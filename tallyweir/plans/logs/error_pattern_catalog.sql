SELECT pattern, count(*) AS log_count, count(DISTINCT topic) AS topic_count,
       min(append_time) AS first_seen, max(append_time) AS last_seen
FROM (
    SELECT topic, append_time, coalesce(array_to_string(
        list_transform(pieces, lambda p: CASE WHEN regexp_matches(p, '[0-9]') THEN '<*>' ELSE p END), ' '
    ), '') AS pattern
    FROM errors
)
GROUP BY pattern
