SELECT topic, partition_no, log_offset, sha1, reason, email, event_time, session_id FROM decoded_rows
