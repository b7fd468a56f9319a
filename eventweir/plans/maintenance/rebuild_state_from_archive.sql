SELECT topic, session_id, first(email ORDER BY insert_date, partition_no, log_offset, sha1) AS email,
    max(event_time) AS event_time, min(insert_date) AS insert_date, count(*) AS records
FROM decoded
WHERE origin = 'archive' AND reason IS NULL AND sha1(payload) = sha1
GROUP BY topic, session_id
