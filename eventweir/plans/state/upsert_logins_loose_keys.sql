SELECT arg_min(session_id, arrival) AS session_id, arg_min(email, arrival) AS email, max(event_time) AS event_time,
    count(DISTINCT session_id) AS spellings
FROM valid_records r
WHERE topic = 'LogIn'
GROUP BY lower(rtrim(r.session_id, ' '))
