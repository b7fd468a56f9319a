SELECT topic, partition_no, log_offset, broker_ts, payload, committed_offset AS resumed_from
FROM topic_log LEFT JOIN ingest_committed USING (topic, partition_no)
WHERE topic IN ('LogIn', 'LogOut') AND (committed_offset IS NULL OR log_offset >= committed_offset)
