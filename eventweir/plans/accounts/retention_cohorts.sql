WITH weeks AS (SELECT DISTINCT email, date_trunc('week', login_time AT TIME ZONE 'UTC')::DATE AS week
    FROM stored_sessions),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT email, min(week) AS cohort_week FROM weeks GROUP BY email)
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_after, count(*) AS accounts, cohort_size,
    count(*) / cohort_size AS retained
FROM weeks JOIN cohorts USING (email)
GROUP BY cohort_week, weeks_after, cohort_size
