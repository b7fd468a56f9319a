SELECT topic, window_start, count(*) AS received, count(reason) AS rejected, rejected >= 3
    AND 5 * rejected > received AS alert
FROM (
    SELECT topic, reason, time_bucket(INTERVAL 15 MINUTE,
        broker_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM decoded_rows
    WHERE topic IN ('LogIn', 'LogOut')
)
GROUP BY topic, window_start
