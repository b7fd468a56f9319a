WITH RECURSIVE named AS (FROM valid_records WHERE email != '' AND session_id != ''),
uses AS (SELECT DISTINCT email, session_id FROM named),
links AS (SELECT DISTINCT a.email, b.email AS other FROM uses a JOIN uses b USING (session_id)),
suspect AS (SELECT session_id FROM named GROUP BY session_id ORDER BY count(*) DESC, session_id LIMIT 1),
reached(email, hops, via_email) USING KEY (email) AS (
    SELECT email, 0, NULL::VARCHAR FROM uses SEMI JOIN suspect USING (session_id)
    UNION ALL
    SELECT other, min(hops) + 1, min(email)
    FROM reached JOIN links USING (email)
    WHERE other NOT IN (SELECT email FROM recurring.reached)
    GROUP BY other
)
SELECT * FROM reached
