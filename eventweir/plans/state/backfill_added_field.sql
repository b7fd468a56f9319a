WITH builds AS (
    SELECT session_id, arg_max(build, arrival) AS build
    FROM (
        SELECT *, -list_position(list_reverse(names), 'Build') AS place,
            json_extract_string(payload, '$.*')[place] AS build
        FROM valid_records
    )
    WHERE topic = 'LogIn' AND types[place] = 'VARCHAR'
    GROUP BY session_id
)
SELECT session_id, coalesce(s.email, n.email) AS email, greatest(s.event_time, n.event_time) AS event_time, build
FROM stored_logins s
FULL JOIN (FROM log_sessions WHERE topic = 'LogIn') n USING (session_id)
LEFT JOIN builds USING (session_id)
