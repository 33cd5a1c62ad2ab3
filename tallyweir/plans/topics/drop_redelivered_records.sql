SELECT topic, partition_id, sum(deliveries)::BIGINT AS row_count, count(*) AS record_count,
       count(*) FILTER (deliveries > 1) AS redelivered_records, max(deliveries) AS most_deliveries
FROM (SELECT topic, partition_id, record_offset, count(*) AS deliveries FROM log_records GROUP BY ALL)
GROUP BY ALL
