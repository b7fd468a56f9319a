SELECT topic, message_no, strlen(payload) AS payload_bytes, sha1(payload) AS sha1 FROM encoded_outboxes
