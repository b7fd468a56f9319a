WITH lasting AS (FROM stored_sessions WHERE duration > 0),
events AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, instant) AS hour_start
    FROM (SELECT unnest([login_time, logout_time]) AS instant, unnest([1, -1]) AS change FROM lasting)
),
levels AS (
    SELECT *, sum(change) OVER (ORDER BY instant) AS active
    FROM (FROM events UNION ALL SELECT DISTINCT hour_start, 0, hour_start FROM events)
)
SELECT hour_start, count(*) FILTER (change = 1) AS started, count(*) FILTER (change = -1) AS ended,
    max(active)::BIGINT AS peak
FROM levels
GROUP BY hour_start
