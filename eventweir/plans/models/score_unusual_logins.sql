WITH known AS (SELECT email, hour(login_time AT TIME ZONE 'UTC') AS hour FROM stored_sessions),
unseen AS (
    SELECT session_id, arg_min(email, arrival) AS email,
        hour(arg_min(event_time, arrival) AT TIME ZONE 'UTC')::INTEGER AS login_hour
    FROM valid_records ANTI JOIN stored_logins USING (session_id)
    WHERE topic = 'LogIn'
    GROUP BY session_id
),
counted AS (
    SELECT *, (SELECT count(*) FROM known WHERE email = unseen.email) AS known_sessions,
        (SELECT count(*) FROM known WHERE email = unseen.email AND hour = login_hour) AS own,
        (SELECT count(*) + 1 FROM known WHERE hour = login_hour) / (SELECT count(*) + 24 FROM known) AS overall
    FROM unseen
)
SELECT * EXCLUDE (own, overall), -ln((own + 5 * overall) / (known_sessions + 5)) AS surprise FROM counted
