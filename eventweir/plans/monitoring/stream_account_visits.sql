WITH pauses AS (
    SELECT *, epoch_us(broker_ts) - epoch_us(lag(broker_ts) OVER (PARTITION BY email ORDER BY broker_ts)) AS pause
    FROM decoded_rows
    WHERE email IS NOT NULL
)
SELECT email, min(broker_ts) AS visit_start, max(broker_ts) AS visit_end, count(*) AS logins,
    count(DISTINCT session_id) AS sessions
FROM (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY email ORDER BY broker_ts) AS visit FROM pauses)
GROUP BY email, visit
