-- The stored logins and logouts after the whole log is merged as one batch. New rows have no id here.
SELECT topic, id, coalesce(s.email, n.email) AS email, greatest(s.event_time, n.event_time) AS event_time, session_id,
    coalesce(insert_date, TIMESTAMPTZ '2024-04-02 00:00:00Z') AS insert_date,
    CASE WHEN topic = 'LogOut' AND if(id IS NULL, n.updated, n.event_time > s.event_time)
        THEN TIMESTAMPTZ '2024-04-02 00:00:00Z' ELSE update_date END AS update_date
FROM states s FULL JOIN log_sessions n USING (topic, session_id)
