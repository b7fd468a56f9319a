WITH versions AS (
    SELECT * FROM valid_records
    WINDOW earlier AS (PARTITION BY topic, session_id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(event_time > max(event_time) OVER earlier, true)
)
SELECT topic, session_id, row_number() OVER session AS version_no, first_value(email) OVER session AS email,
    event_time, broker_ts AS valid_from, lead(broker_ts) OVER session AS valid_to
FROM versions
WINDOW session AS (PARTITION BY topic, session_id ORDER BY arrival)
