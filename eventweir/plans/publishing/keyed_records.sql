SELECT topic, partition_no, log_offset, sha1, broker_ts, session_id AS message_key
FROM records
WHERE topic IN ('LogIn', 'LogOut')
