WITH consumed AS (
    SELECT log_minute AS log_time, count(*) AS line_count
    FROM errors JOIN saved_offsets USING (topic, partition_id)
    WHERE record_offset < next_offset
    GROUP BY log_minute
)
SELECT log_time, coalesce(log_count, 0) AS stored_count, coalesce(line_count, 0) AS recount,
       CASE sign(stored_count - recount) WHEN 0 THEN 'match' WHEN 1 THEN 'over' ELSE 'under' END AS verdict
FROM stored_totals FULL JOIN consumed USING (log_time)
