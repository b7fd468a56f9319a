WITH archived AS (
    SELECT topic, session_id, max(event_time) AS archived_time, list(DISTINCT email) AS archived_emails
    FROM decoded
    WHERE origin = 'archive' AND reason IS NULL
    GROUP BY ALL
),
kept AS (SELECT topic, session_id, max(event_time) AS stored_time, list(email) AS emails FROM states GROUP BY ALL)
SELECT topic, session_id, CASE
        WHEN stored_time IS NULL THEN 'missing_row'
        WHEN archived_time IS NULL THEN 'no_source'
        WHEN epoch_us(archived_time) - epoch_us(stored_time) > 2000 THEN 'stale_time'
        WHEN epoch_us(stored_time) - epoch_us(archived_time) > 2000 THEN 'time_ahead'
        WHEN topic = 'LogIn' AND NOT list_has_all(archived_emails, emails) THEN 'foreign_email'
    END AS finding, stored_time, archived_time
FROM kept FULL JOIN archived USING (topic, session_id)
WHERE finding IS NOT NULL
