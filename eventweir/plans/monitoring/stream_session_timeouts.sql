SELECT * FROM (SELECT session_id, email, first_ts + INTERVAL 12 HOUR AS deadline FROM log_sessions
    WHERE topic = 'LogIn') i
WHERE deadline < (SELECT max(broker_ts) FROM topic_log)
    AND NOT EXISTS (FROM valid_records o WHERE topic = 'LogOut' AND o.session_id = i.session_id
        AND broker_ts <= deadline)
