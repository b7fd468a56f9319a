SELECT session_id, email, login_time, logout_time,
    CASE WHEN logout_time IS NULL THEN 'open' WHEN duration < 0 THEN 'reversed' ELSE 'closed' END AS status,
    if(duration >= 0, duration, NULL) AS duration_us
FROM stored_sessions
UNION ALL
SELECT session_id, NULL, NULL, max(event_time), 'orphan_logout', NULL
FROM stored_logouts ANTI JOIN stored_logins USING (session_id)
GROUP BY session_id
