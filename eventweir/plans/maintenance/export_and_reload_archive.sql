SELECT topic, (insert_date AT TIME ZONE 'UTC')::DATE AS insert_day, count(*) AS row_count,
    sum(strlen(payload))::BIGINT AS payload_bytes, count(*) FILTER (sha1(payload) = sha1) AS intact,
    max(insert_date) AS last_insert
FROM archives
GROUP BY ALL
