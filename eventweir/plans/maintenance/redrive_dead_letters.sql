WITH letters AS (
    SELECT * FROM decoded
    WHERE origin = 'error'
    QUALIFY error_id = min(error_id) OVER (PARTITION BY topic, partition_no, log_offset, sha1)
)
SELECT error_id, topic,
    CASE WHEN a.payload IS NOT NULL THEN 'already_archived' WHEN l.reason IS NULL THEN 'recovered' ELSE 'still_bad' END
        AS outcome,
    if(a.payload IS NULL, l.reason, NULL) AS reason, if(a.payload IS NULL, l.email, NULL) AS email,
    if(a.payload IS NULL, l.event_time, NULL) AS event_time, if(a.payload IS NULL, l.session_id, NULL) AS session_id
FROM letters l LEFT JOIN archives a USING (topic, partition_no, log_offset, sha1)
