SELECT topic, sha1, session_id, count(*) AS copies, count(DISTINCT partition_no) AS partition_count,
    min(broker_ts) AS first_ts, max(broker_ts) AS last_ts
FROM valid_records
GROUP BY ALL
HAVING copies > 1
