SELECT if(origin = 'error', 'stored_errors', lower(topic) || '_archive') AS source_table, topic, partition_no,
    log_offset,
    sha1 AS stored_sha1, sha1(payload) AS actual_sha1
FROM messages
WHERE origin IN ('archive', 'error') AND stored_sha1 != actual_sha1
