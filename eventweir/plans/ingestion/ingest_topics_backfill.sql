WITH backlog AS (
    SELECT * FROM records LEFT JOIN ingest_committed USING (topic, partition_no)
    WHERE committed_offset IS NULL OR log_offset >= committed_offset
),
newest AS (SELECT topic, session_id, max(event_time) AS new_time FROM backlog WHERE reason IS NULL GROUP BY ALL),
changes AS (
    SELECT lower(topic) AS target, id IS NOT NULL AS stored, new_time > event_time AS advanced
    FROM states FULL JOIN newest USING (topic, session_id)
    UNION ALL
    SELECT lower(topic) || '_archive', insert_date IS NOT NULL, false
    FROM archives FULL JOIN (FROM backlog WHERE reason IS NULL) USING (topic, partition_no, log_offset, sha1)
    UNION ALL
    SELECT 'error', error_id IS NOT NULL, false
    FROM errors FULL JOIN (FROM backlog WHERE reason IS NOT NULL) USING (topic, partition_no, log_offset, sha1)
)
SELECT target, count(*) FILTER (stored) AS rows_before, count(*) FILTER (NOT stored) AS inserted,
    count(*) FILTER (advanced) AS advanced, count(stored) AS rows_after
FROM (SELECT unnest(['login', 'logout', 'login_archive', 'logout_archive', 'error']) AS target)
LEFT JOIN changes USING (target)
GROUP BY target
