SELECT job_name, batch_time, topic, partition_id, from_offset, until_offset,
       lag(until_offset) OVER history AS previous_until,
       CASE WHEN until_offset < from_offset THEN 'reversed'
            WHEN from_offset > previous_until THEN 'gap'
            WHEN from_offset < previous_until AND until_offset = previous_until
                 AND from_offset = lag(from_offset) OVER history THEN 'replay'
            WHEN from_offset < previous_until THEN 'overlap' END AS problem
FROM entries
WINDOW history AS (PARTITION BY job_name, topic, partition_id ORDER BY batch_time)
QUALIFY problem IS NOT NULL
