SELECT topic, partition_no,
    CASE WHEN archived AND dead THEN 'both' WHEN archived THEN 'archived' WHEN dead THEN 'dead_lettered'
        WHEN log_offset < committed_offset THEN 'lost' ELSE 'pending' END AS status,
    count(*) AS records, min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM (SELECT DISTINCT topic, partition_no, log_offset, sha1 FROM log_rows WHERE topic IN ('LogIn', 'LogOut'))
NATURAL LEFT JOIN (SELECT DISTINCT topic, partition_no, log_offset, sha1, true AS archived FROM archives)
NATURAL LEFT JOIN (SELECT DISTINCT topic, partition_no, log_offset, sha1, true AS dead FROM errors)
NATURAL LEFT JOIN ingest_committed
GROUP BY ALL
