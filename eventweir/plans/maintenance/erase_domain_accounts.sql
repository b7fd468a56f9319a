WITH pattern AS (SELECT '@[Tt][Ee][Ss][Ss][Ii][Vv][Oo]\.[Ee][Xx][Aa][Mm][Pp][Ll][Ee]([^A-Za-z0-9.-]|$)' AS address),
erased AS (SELECT session_id FROM stored_logins, pattern GROUP BY 1 HAVING bool_and(regexp_matches(email, address)))
SELECT 'login' AS target, login_id AS row_id, NULL AS topic, NULL AS partition_no, NULL AS log_offset, NULL AS sha1
FROM stored_logins, pattern
WHERE regexp_matches(email, address)
UNION ALL
SELECT 'logout', logout_id, NULL, NULL, NULL, NULL FROM stored_logouts SEMI JOIN erased USING (session_id)
UNION ALL
SELECT if(origin = 'archive', lower(topic) || '_archive', 'error'), error_id, topic, partition_no, log_offset, sha1
FROM decoded, pattern
WHERE origin IN ('archive', 'strict_error') AND (
    regexp_matches(payload, address) OR regexp_matches(email, address)
    OR topic = 'LogOut' AND session_id IN (FROM erased)
)
