-- Definitions that the statements share: the decoded log and archives, records, and stored sessions.
WITH archives AS (
    SELECT 'LogIn' AS topic, *, lower(hex(payload_sha1)) AS sha1 FROM login_archive
    UNION ALL
    SELECT 'LogOut', *, lower(hex(payload_sha1)) FROM logout_archive
),
errors AS (SELECT *, lower(hex(payload_sha1)) AS sha1 FROM stored_errors),
log_rows AS (SELECT *, sha1(coalesce(payload, '')) AS sha1 FROM topic_log),
states AS (
    SELECT 'LogIn' AS topic, login_id AS id, * EXCLUDE (login_id) FROM stored_logins
    UNION ALL BY NAME
    SELECT 'LogOut' AS topic, logout_id AS id, * EXCLUDE (logout_id) FROM stored_logouts
),
outboxes AS (
    SELECT 'LogIn' AS topic, * FROM login_outbox
    UNION ALL BY NAME
    SELECT 'LogOut' AS topic, * FROM logout_outbox
),

-- Messages of the origin 'error' are decoded tolerantly, all others strictly.
messages AS NOT MATERIALIZED (
    SELECT 'log' AS origin, * FROM log_rows
    UNION ALL BY NAME
    SELECT 'archive' AS origin, * FROM archives
    UNION ALL BY NAME
    SELECT unnest(['error', 'strict_error']) AS origin, * FROM errors
),
-- DuckDB accepts trailing commas, NaN and Infinity, so these are looked for outside the strings.
objects AS NOT MATERIALIZED (
    SELECT *, CASE
        WHEN json_valid(payload) AND regexp_matches(payload, '^[ \t\r\n]*\{')
            AND NOT regexp_matches(regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN payload END AS object
    FROM messages
),
members AS NOT MATERIALIZED (
    SELECT *,
        json_keys(object) AS names,
        json_type(object, '$.*') AS types,
        json_extract_string(object, '$.*') AS texts,
        list_reverse(list_transform(json_keys(object), lambda name: CASE
            WHEN origin != 'error' THEN name
            WHEN regexp_full_match(name, '[Ee][Mm][Aa][Ii][Ll]') THEN 'Email'
            WHEN regexp_full_match(name, '[Tt][Ii][Mm][Ee]') THEN 'Time'
            WHEN regexp_full_match(name, '[Ss][Ee][Ss][Ss][Ii][Oo][Nn][Ii][Dd]') THEN 'SessionId'
        END)) AS names_from_end
    FROM objects
),
fields AS NOT MATERIALIZED (
    SELECT *,
        if(topic = 'LogIn', types[-list_position(names_from_end, 'Email')], NULL) AS email_type,
        if(topic = 'LogIn', texts[-list_position(names_from_end, 'Email')], NULL) AS email_text,
        types[-list_position(names_from_end, 'Time')] AS time_type,
        texts[-list_position(names_from_end, 'Time')] AS time_text,
        types[-list_position(names_from_end, 'SessionId')] AS session_type,
        texts[-list_position(names_from_end, 'SessionId')] AS session_text
    FROM members
),
time_parts AS NOT MATERIALIZED (
    SELECT *, regexp_extract(
        if(origin = 'error', replace(time_text, ' ', 'T'), time_text),
        '^(\d{4}-\d\d-\d\d)(?:T([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{1,16}))?)?'
            || '(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
        ['day', 'hours', 'minutes', 'seconds', 'fraction', 'sign', 'zone_hours', 'zone_minutes']
    ) AS t
    FROM fields
),
timed AS NOT MATERIALIZED (
    SELECT *, CASE WHEN t.day >= '0001' AND t.zone_hours || t.zone_minutes <= '1400' THEN
        epoch_us(try_cast(t.day AS DATE))
        + rpad(left(t.fraction, 6), 6, '0')::BIGINT
        + 1000000 * (('0' || t.hours)::BIGINT * 3600 + ('0' || t.minutes)::BIGINT * 60 + ('0' || t.seconds)::BIGINT)
        + if(t.sign = '-', 60000000, -60000000) * (('0' || t.zone_hours)::BIGINT * 60 + ('0' || t.zone_minutes)::BIGINT)
    END AS micros
    FROM time_parts
),
checked AS NOT MATERIALIZED (
    SELECT *, CASE
        WHEN topic NOT IN ('LogIn', 'LogOut') THEN 'unknown_topic'
        WHEN coalesce(payload, '') = '' THEN 'empty_payload'
        WHEN object IS NULL THEN 'malformed_json'
        WHEN time_type != 'VARCHAR' OR email_type NOT IN ('VARCHAR', 'NULL')
            OR session_type NOT IN ('VARCHAR', 'NULL') THEN 'wrong_type'
        WHEN time_text IS NOT NULL AND micros IS NULL THEN 'bad_timestamp'
        WHEN time_text IS NULL OR session_text IS NULL OR (topic = 'LogIn' AND email_text IS NULL) THEN 'missing_field'
        WHEN length(email_text) > 100 OR length(session_text) > 50 THEN 'too_long'
        WHEN micros NOT BETWEEN epoch_us(TIMESTAMP '1753-01-01') AND epoch_us(TIMESTAMP '9999-12-31 23:59:59.997')
            THEN 'out_of_range'
    END AS reason
    FROM timed
),
decoded AS NOT MATERIALIZED (
    SELECT origin, topic, partition_no, log_offset, sha1, broker_ts, insert_date, error_id, payload, names, types,
        reason,
        if(reason IS NULL, email_text, NULL) AS email,
        make_timestamptz(if(reason IS NULL, micros, NULL)) AS event_time,
        if(reason IS NULL, session_text, NULL) AS session_id
    FROM checked
),
decoded_rows AS (SELECT * EXCLUDE (insert_date, error_id) FROM decoded WHERE origin = 'log'),
records AS (
    SELECT *, row_number() OVER (ORDER BY broker_ts, partition_no, log_offset, topic) AS arrival
    FROM decoded_rows
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no, log_offset, sha1 ORDER BY broker_ts) = 1
),
valid_records AS (SELECT * FROM records WHERE reason IS NULL),

-- What merging the whole log into empty tables gives.
log_sessions AS (
    SELECT topic, session_id, arg_min(email, arrival) AS email, max(event_time) AS event_time,
        topic = 'LogOut' AND max(event_time) > arg_min(event_time, arrival) AS updated,
        min(broker_ts) AS first_ts
    FROM valid_records
    GROUP BY topic, session_id
),
stored_sessions AS (
    SELECT *, epoch_us(logout_time) - epoch_us(login_time) AS duration
    FROM (SELECT session_id, arg_min(email, login_id) AS email, max(event_time) AS login_time
        FROM stored_logins GROUP BY 1)
    LEFT JOIN (SELECT session_id, max(event_time) AS logout_time FROM stored_logouts GROUP BY 1) USING (session_id)
),
committed AS (
    SELECT consumer_group, topic, partition_no, next_offset AS committed_offset
    FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, partition_no ORDER BY commit_ts DESC,
        next_offset DESC) = 1
),
ingest_committed AS (SELECT * EXCLUDE (consumer_group) FROM committed WHERE consumer_group = 'ingest'),
checked_outboxes AS (
    SELECT *, CASE
        WHEN topic = 'LogIn' AND email IS NULL THEN ['missing_field', 'email']
        WHEN session_id IS NULL THEN ['missing_field', 'session_id']
        WHEN length(email) > 100 THEN ['too_long', 'email']
        WHEN length(session_id) > 50 THEN ['too_long', 'session_id']
        WHEN event_time NOT BETWEEN TIMESTAMPTZ '1753-01-01 00:00:00Z' AND TIMESTAMPTZ '9999-12-31 23:59:59.997Z'
            THEN ['out_of_range', 'event_time']
    END AS violation
    FROM outboxes
),
encoded_outboxes AS (
    SELECT topic, message_no, '{' || if(topic = 'LogIn', concat_ws(',', e, t, s),
        concat_ws(',', s, t)) || '}' AS payload
    FROM (
        SELECT topic, message_no,
            '"Email":' || coalesce(to_json(email)::VARCHAR, 'null') AS e,
            '"Time":"' || strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '"' AS t,
            '"SessionId":' || coalesce(to_json(session_id)::VARCHAR, 'null') AS s
        FROM outboxes
    )
)
