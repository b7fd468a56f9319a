WITH runs(run_no, since, until) AS (
    VALUES (1, TIMESTAMPTZ '-infinity', TIMESTAMPTZ '2024-03-15 00:00:00Z'),
        (2, TIMESTAMPTZ '2024-03-15 00:00:00Z', TIMESTAMPTZ 'infinity'),
        (3, TIMESTAMPTZ 'infinity', TIMESTAMPTZ 'infinity')
),
sessions AS (
    SELECT run_no, topic, session_id, max(event_time) > arg_min(event_time, arrival) AS advanced
    FROM runs JOIN valid_records ON broker_ts < until
    GROUP BY ALL
)
SELECT run_no,
    (SELECT count(*) FROM topic_log WHERE broker_ts >= since AND broker_ts < until) AS rows_read,
    (SELECT count(*) FROM sessions WHERE run_no = runs.run_no AND topic = 'LogIn') AS logins,
    (SELECT count(*) FROM sessions WHERE run_no = runs.run_no AND topic = 'LogOut') AS logouts,
    (SELECT count(*) FROM sessions WHERE run_no = runs.run_no AND topic = 'LogOut' AND advanced) AS updated_logouts,
    (SELECT count(*) FROM valid_records WHERE broker_ts < until) AS archived,
    (SELECT count(reason) FROM records WHERE broker_ts < until) AS dead_letters
FROM runs
