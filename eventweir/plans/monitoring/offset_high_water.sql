SELECT topic, partition_no, log_offset AS last_offset, log_offset + 1 AS next_offset, broker_ts AS last_ts
FROM topic_log
QUALIFY row_number() OVER (PARTITION BY topic, partition_no ORDER BY log_offset DESC, broker_ts DESC) = 1
