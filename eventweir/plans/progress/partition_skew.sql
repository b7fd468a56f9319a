WITH loads AS (
    SELECT topic, partition_no, count(*) AS row_count, sum(strlen(coalesce(payload, '')))::BIGINT AS payload_bytes
    FROM topic_log
    GROUP BY ALL
),
tops AS (
    SELECT topic, partition_no, first(session_id ORDER BY messages DESC, session_id) AS top_session,
        max(messages) AS top
    FROM (SELECT topic, partition_no, session_id, count(*) AS messages FROM decoded_rows
        WHERE reason IS NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT loads.*, row_count / avg(row_count) OVER (PARTITION BY topic) AS load_ratio, top_session,
    coalesce(top, 0) AS top_session_rows
FROM loads LEFT JOIN tops USING (topic, partition_no)
