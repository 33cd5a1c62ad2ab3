SELECT log_time, coalesce(log_count, 0) + coalesce(added, 0) AS log_count,
       CASE WHEN stored.log_count IS NULL THEN 'inserted' WHEN added IS NULL THEN 'kept' ELSE 'updated' END
           AS merge_action
FROM stored_totals AS stored
FULL JOIN (SELECT log_minute AS log_time, count(*) AS added FROM errors GROUP BY log_minute) USING (log_time)
