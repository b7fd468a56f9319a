SELECT *, CASE WHEN previous_time IS NULL THEN 'insert' WHEN event_time > previous_time THEN 'update'
    WHEN event_time = previous_time THEN 'same' ELSE 'stale' END AS effect
FROM (
    SELECT topic, partition_no, log_offset, sha1, session_id, event_time,
        greatest(stored_time, max(event_time) OVER earlier) AS previous_time
    FROM valid_records
    LEFT JOIN (SELECT topic, session_id, max(event_time) AS stored_time FROM states GROUP BY ALL)
        USING (topic, session_id)
    WINDOW earlier AS (PARTITION BY topic, session_id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
