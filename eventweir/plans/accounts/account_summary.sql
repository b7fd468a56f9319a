SELECT email, count(*) AS sessions, count(*) - count(logout_time) AS open_sessions, min(login_time) AS first_login,
    max(login_time) AS last_login, first(session_id ORDER BY login_time DESC, session_id) AS latest_session,
    list_sort(list(duration) FILTER (duration >= 0))[(count(*) FILTER (duration >= 0) + 1) // 2] AS median_duration_us
FROM stored_sessions
GROUP BY email
