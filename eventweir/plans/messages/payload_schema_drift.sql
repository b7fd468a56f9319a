WITH sent AS (
    SELECT topic, broker_ts, field_name, arg_max(type, place) AS type
    FROM (
        SELECT topic, arrival, broker_ts, unnest(names) AS field_name, unnest(types) AS type,
            generate_subscripts(names, 1) AS place
        FROM records
    )
    GROUP BY topic, arrival, broker_ts, field_name
)
SELECT topic, field_name,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
        ELSE 'number' END AS json_type,
    count(*) AS records, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
    (topic IN ('LogIn', 'LogOut') AND field_name IN ('Time', 'SessionId'))
        OR (topic = 'LogIn' AND field_name = 'Email') AS declared
FROM sent
GROUP BY ALL
