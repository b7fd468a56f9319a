WITH days AS (
    SELECT email, (login_time AT TIME ZONE 'UTC')::DATE AS day, min(day) OVER (PARTITION BY email) AS first_day
    FROM stored_sessions
)
SELECT login_day, count(*) FILTER (day = login_day) AS sessions,
    count(DISTINCT email) FILTER (day = login_day) AS accounts,
    count(DISTINCT email) FILTER (first_day = login_day) AS new_accounts,
    count(DISTINCT email) FILTER (day > login_day - 7) AS accounts_7d, count(DISTINCT email) AS accounts_28d
FROM (SELECT DISTINCT day AS login_day FROM days) JOIN days ON day BETWEEN login_day - 27 AND login_day
GROUP BY login_day
