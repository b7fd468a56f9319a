-- The dead letters after the log's rejects are appended. New rows have no id here.
SELECT error_id, topic, partition_no, log_offset, sha1, coalesce(e.payload, r.payload, '') AS payload,
    coalesce(e.error_text, reason) AS error_text
FROM errors e FULL JOIN (FROM records WHERE reason IS NOT NULL) r USING (topic, partition_no, log_offset, sha1)
