SELECT *, records / sum(records) OVER (PARTITION BY topic, log_day) AS share
FROM (
    SELECT topic, (broker_ts AT TIME ZONE 'UTC')::DATE AS log_day, coalesce(reason, 'valid') AS outcome,
        count(*) AS records, count(DISTINCT sha1) AS payloads
    FROM records
    GROUP BY ALL
)
