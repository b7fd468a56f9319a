SELECT consumer_group, topic, partition_no, committed_offset, max(log_offset) + 1 AS end_offset,
    count(*) FILTER (coalesce(log_offset >= committed_offset, true)) AS pending,
    min(broker_ts) FILTER (coalesce(log_offset >= committed_offset, true)) AS oldest_pending_ts
FROM records
JOIN (SELECT DISTINCT consumer_group, topic FROM offset_commits) USING (topic)
LEFT JOIN committed USING (consumer_group, topic, partition_no)
GROUP BY ALL
