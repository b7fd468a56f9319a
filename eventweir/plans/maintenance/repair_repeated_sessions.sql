SELECT topic, session_id, min(id) AS kept_id, arg_min(email, id) AS email, max(event_time) AS event_time,
    arg_min(insert_date, id) AS insert_date, max(update_date) AS update_date, count(*) AS rows_merged
FROM states
GROUP BY topic, session_id
