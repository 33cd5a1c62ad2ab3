SELECT host, append_time AS silent_from,
       lead(append_time) OVER (PARTITION BY host ORDER BY append_time) AS resumed_time
FROM (SELECT DISTINCT host, append_time FROM logs WHERE host IS NOT NULL)
QUALIFY coalesce(resumed_time, (SELECT max(append_time) FROM log_records)) > append_time + INTERVAL 6 HOUR
