WITH lasting AS (FROM stored_sessions WHERE duration > 0)
SELECT a.session_id, a.email, count(*) AS overlap_count,
    count(*) FILTER (b.login_time <= a.login_time) AS active_at_login
FROM lasting a JOIN lasting b
    ON a.email = b.email AND a.session_id != b.session_id AND a.login_time < b.logout_time
        AND b.login_time < a.logout_time
GROUP BY ALL
