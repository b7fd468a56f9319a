WITH RECURSIVE named AS (FROM valid_records WHERE email != '' AND session_id != ''),
uses AS (SELECT DISTINCT email, session_id FROM named),
links AS (SELECT DISTINCT a.email, b.email AS other FROM uses a JOIN uses b USING (session_id)),
reach AS (
    SELECT email, other FROM links
    UNION
    SELECT reach.email, links.other FROM reach JOIN links ON links.email = reach.other
)
SELECT email, min(other) AS group_email, count(*) AS group_size FROM reach GROUP BY email
