SELECT topic, session_id, arg_min(email, message_no) AS email, max(event_time) AS event_time,
    topic = 'LogOut' AND max(event_time) > arg_min(event_time, message_no) AS updated, count(*) AS archived
FROM checked_outboxes
WHERE violation IS NULL
GROUP BY topic, session_id
