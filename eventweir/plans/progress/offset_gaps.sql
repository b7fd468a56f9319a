SELECT topic, partition_no, lag(log_offset) OVER log + 1 AS gap_start, log_offset - 1 AS gap_end,
    log_offset - lag(log_offset) OVER log - 1 AS missing, lag(broker_ts) OVER log AS before_ts, broker_ts AS after_ts
FROM topic_log
WINDOW log AS (PARTITION BY topic, partition_no ORDER BY log_offset, broker_ts)
QUALIFY missing > 0
