SELECT topic, partition_no, log_offset, sha1, coalesce(a.payload, r.payload) AS payload,
    coalesce(a.insert_date, TIMESTAMPTZ '2024-04-02 00:00:00Z') AS insert_date
FROM archives a FULL JOIN valid_records r USING (topic, partition_no, log_offset, sha1)
