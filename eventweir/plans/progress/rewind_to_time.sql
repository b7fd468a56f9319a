WITH marked AS (
    SELECT *, broker_ts >= TIMESTAMPTZ '2024-03-15 00:00:00Z' AS wanted,
        coalesce(min(log_offset) FILTER (wanted) OVER log, max(log_offset) OVER log + 1) AS next_offset
    FROM topic_log
    WHERE topic IN ('LogIn', 'LogOut')
    WINDOW log AS (PARTITION BY topic, partition_no)
)
SELECT topic, partition_no, next_offset, count(*) FILTER (log_offset >= next_offset) AS rows_to_read,
    count(*) FILTER (log_offset >= next_offset AND NOT wanted) AS earlier_rows
FROM marked
GROUP BY ALL
