WITH marked AS (
    SELECT *, arrival = min(arrival) OVER of_session AS is_first,
        event_time = max(event_time) OVER of_session AS is_newest,
        is_newest AND topic = 'LogIn' AND email = arg_min(email, arrival) OVER of_session AS is_enough
    FROM valid_records
    WINDOW of_session AS (PARTITION BY topic, session_id)
)
SELECT topic, partition_no, log_offset, broker_ts, payload
FROM marked
QUALIFY is_first AND NOT bool_or(is_enough) OVER (PARTITION BY topic, session_id)
    OR row_number() OVER (PARTITION BY topic, session_id ORDER BY is_enough DESC, is_newest DESC, arrival) = 1
