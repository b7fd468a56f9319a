SELECT partition_no, log_offset, session_id, event_time AS logout_time, s.email, login_time
FROM decoded_rows LEFT JOIN stored_sessions s USING (session_id)
WHERE topic = 'LogOut' AND reason IS NULL
