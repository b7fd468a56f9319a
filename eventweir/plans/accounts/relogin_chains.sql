WITH RECURSIVE links AS (
    SELECT s.session_id, first(c.session_id ORDER BY c.logout_time DESC, c.session_id) AS previous_session
    FROM stored_sessions s LEFT JOIN stored_sessions c
        ON c.email = s.email AND c.login_time < s.login_time
        AND epoch_us(s.login_time) - epoch_us(c.logout_time) BETWEEN 0 AND 300000000
    GROUP BY s.session_id
),
chains AS (
    SELECT *, session_id AS root_session, 0 AS depth FROM links WHERE previous_session IS NULL
    UNION ALL
    SELECT links.*, root_session, depth + 1 FROM links JOIN chains ON links.previous_session = chains.session_id
)
SELECT * FROM chains
