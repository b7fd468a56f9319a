SELECT session_id, r.email AS other_email, coalesce(s.email, n.email) AS kept_email,
    count(*) AS records, min(broker_ts) AS first_seen
FROM valid_records r JOIN log_sessions n USING (topic, session_id) LEFT JOIN stored_sessions s USING (session_id)
WHERE other_email != kept_email
GROUP BY ALL
