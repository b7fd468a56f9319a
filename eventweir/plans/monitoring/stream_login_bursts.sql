SELECT email, window_start, count(DISTINCT session_id) AS sessions, min(broker_ts) AS first_ts,
    max(broker_ts) AS last_ts
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, broker_ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM decoded_rows
    WHERE email IS NOT NULL
)
GROUP BY ALL
HAVING sessions >= 5
