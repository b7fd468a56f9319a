WITH weekly AS (
    SELECT topic, date_trunc('week', broker_ts AT TIME ZONE 'UTC')::DATE AS batch_week,
        count(*) FILTER (NOT is_record) AS received, count(*) FILTER (is_record) AS added
    FROM (
        SELECT topic, broker_ts, false AS is_record FROM topic_log UNION ALL SELECT topic, broker_ts, true FROM records
    )
    WHERE topic IN ('LogIn', 'LogOut')
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER in_order AS flush_no, (sum(added) OVER in_order)::BIGINT AS stored_records
    FROM weekly
    WINDOW in_order AS (PARTITION BY topic ORDER BY batch_week)
)
SELECT if(topic = 'LogOut' AND flush_no > 1, 2, 1) AS run_no, topic, batch_week, 'committed' AS status, received,
    stored_records, NULL AS error_text
FROM numbered
UNION ALL
SELECT 1, topic, batch_week, 'failed', received, stored_records - added, 'InjectedFault: sink unavailable'
FROM numbered
WHERE topic = 'LogOut' AND flush_no = 2
