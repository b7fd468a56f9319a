SELECT * EXCLUDE (delays), delays[(50 * records + 99) // 100] AS p50_us, delays[(95 * records + 99) // 100] AS p95_us,
    delays[(99 * records + 99) // 100] AS p99_us
FROM (
    SELECT topic, (broker_ts AT TIME ZONE 'UTC')::DATE AS log_day, count(*) AS records,
        count(*) FILTER (broker_ts < event_time) AS early, count(*) FILTER (event_time < previous) AS out_of_order,
        list_sort(list(epoch_us(broker_ts) - epoch_us(event_time))) AS delays
    FROM (SELECT *, lag(event_time) OVER (PARTITION BY topic, partition_no ORDER BY arrival) AS previous
        FROM valid_records)
    GROUP BY ALL
)
