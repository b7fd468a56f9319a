SELECT topic, partition_no, log_offset, count(DISTINCT sha1) AS payloads,
    count(DISTINCT sha1) FILTER (origin = 'log') AS in_log, count(DISTINCT sha1) FILTER (origin != 'log') AS in_store
FROM messages
GROUP BY ALL
HAVING payloads > 1
