SELECT if(reason = 'unknown_topic', 'unrouted', lower(topic) || if(reason IS NULL, '_events', '_rejects')) AS route,
    (broker_ts AT TIME ZONE 'UTC')::DATE AS log_day,
    count(*) AS row_count, count(DISTINCT session_id) AS sessions, max(event_time) AS latest_time
FROM decoded_rows
GROUP BY ALL
