SELECT *, (
    SELECT count(*) FROM records r
    WHERE (r.topic, r.partition_no) = (c.topic, c.partition_no) AND log_offset >= to_offset AND log_offset < from_offset
) AS replayed
FROM (
    SELECT consumer_group, topic, partition_no, commit_ts, lag(next_offset) OVER history AS from_offset,
        next_offset AS to_offset
    FROM offset_commits
    WINDOW history AS (PARTITION BY consumer_group, topic, partition_no ORDER BY commit_ts, next_offset)
) c
WHERE to_offset < from_offset
