SELECT session_id, i.email, i.event_time AS login_time, o.event_time AS logout_time,
    epoch_us(o.event_time) - epoch_us(i.event_time) AS duration_us, greatest(i.first_ts, o.first_ts) AS paired_at
FROM log_sessions i JOIN log_sessions o USING (session_id)
WHERE i.topic = 'LogIn' AND o.topic = 'LogOut'
