WITH tables AS (
    SELECT 'logout' AS name, logout_id IS NOT NULL AS stored, update_date IS NOT NULL AS was_stamped,
        if(logout_id IS NULL, updated, n.event_time > s.event_time) AS gets_stamped
    FROM stored_logouts s FULL JOIN (FROM log_sessions WHERE topic = 'LogOut') n USING (session_id)
    UNION ALL
    SELECT 'archive', insert_date IS NOT NULL, false, false
    FROM archives FULL JOIN valid_records USING (topic, partition_no, log_offset, sha1)
    WHERE topic = 'LogOut'
    UNION ALL
    SELECT 'error', error_id IS NOT NULL, false, false
    FROM errors FULL JOIN (FROM records WHERE topic = 'LogOut' AND reason IS NOT NULL)
        USING (topic, partition_no, log_offset, sha1)
)
SELECT attempt_no, count(*) FILTER (name = 'logout') AS logout_rows,
    count(*) FILTER (was_stamped OR (gets_stamped AND attempt_no > 1)) AS stamped_rows,
    count(*) FILTER (name = 'archive') AS archive_rows, count(*) FILTER (name = 'error') AS error_rows,
    attempt_no = 3 AS progress_stored
FROM (VALUES (1), (2), (3)) attempts(attempt_no) LEFT JOIN tables ON stored OR attempt_no > 1
GROUP BY attempt_no
