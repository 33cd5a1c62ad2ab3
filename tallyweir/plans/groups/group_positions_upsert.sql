SELECT group_id, topic, partition_id, max(committed_offset) AS next_offset,
       first(commit_time ORDER BY committed_offset DESC, commit_time) AS reached_time,
       max(commit_time) AS last_commit_time
FROM commits
GROUP BY ALL
