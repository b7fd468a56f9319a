WITH split AS (
    SELECT session_id, epoch_us(event_time) AS micros, (micros % 1000000 + 1000000) % 1000000 AS fraction,
        (3 * fraction + 5000) // 10000 AS ticks
    FROM valid_records
    WHERE topic = 'LogOut'
),
rounded AS (
    SELECT session_id, make_timestamptz(max(micros - fraction + (10 * ticks + 1) // 3 * 1000)) AS new_time
    FROM split
    GROUP BY session_id
)
SELECT logout_id AS stored_id, session_id, greatest(s.event_time, new_time) AS event_time,
    CASE WHEN logout_id IS NULL THEN 'inserted' WHEN new_time > s.event_time THEN 'advanced'
        ELSE 'unchanged' END AS outcome
FROM stored_logouts s FULL JOIN rounded USING (session_id)
