-- The logout table, without its ids, after one batch per day.
SELECT session_id, max(event_time) AS event_time, min(stamp) AS insert_date,
    if(max(event_time) > arg_min(event_time, arrival), first(stamp ORDER BY event_time DESC, arrival),
        NULL) AS update_date
FROM (SELECT *, ((broker_ts AT TIME ZONE 'UTC')::DATE + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS stamp FROM valid_records)
WHERE topic = 'LogOut'
GROUP BY session_id
