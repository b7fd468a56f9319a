-- The metrics of one batch per week, without the measured times.
SELECT date_trunc('week', broker_ts AT TIME ZONE 'UTC')::DATE AS batch_week, topic, partition_no,
    count(*) AS received, count(*) - count(reason) AS valid, count(reason) AS rejected,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM decoded_rows
GROUP BY ALL
