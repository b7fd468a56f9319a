WITH lost AS (
    SELECT * FROM records JOIN ingest_committed USING (topic, partition_no)
    ANTI JOIN archives USING (topic, partition_no, log_offset, sha1)
    ANTI JOIN errors USING (topic, partition_no, log_offset, sha1)
    WHERE topic IN ('LogIn', 'LogOut') AND log_offset < committed_offset
),
newest AS (SELECT topic, session_id, max(event_time) AS new_time FROM lost WHERE reason IS NULL GROUP BY ALL),
changes AS (
    SELECT lower(topic) AS target, id IS NOT NULL AS stored, new_time > event_time AS advanced
    FROM states FULL JOIN newest USING (topic, session_id)
    UNION ALL
    SELECT lower(topic) || '_archive', true, false FROM archives
    UNION ALL
    SELECT 'error', true, false FROM errors
    UNION ALL
    SELECT if(reason IS NULL, lower(topic) || '_archive', 'error'), false, false FROM lost
)
SELECT target, count(*) FILTER (stored) AS rows_before, count(*) FILTER (NOT stored) AS inserted,
    count(*) FILTER (advanced) AS advanced, count(stored) AS rows_after
FROM (SELECT unnest(['login', 'logout', 'login_archive', 'logout_archive', 'error']) AS target)
LEFT JOIN changes USING (target)
GROUP BY target
