SELECT topic, time_bucket(INTERVAL 1 HOUR, broker_ts) AS hour_start, count(*) AS records,
    count(*) FILTER (wait > 15000000) AS overdue, list_sort(list(wait))[(count(*) + 1) // 2] AS p50_us,
    max(wait) AS max_us
FROM (
    SELECT topic, broker_ts, epoch_us(insert_date) - epoch_us(broker_ts) AS wait
    FROM records JOIN archives USING (topic, partition_no, log_offset, sha1)
)
GROUP BY topic, hour_start
