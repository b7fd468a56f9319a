SELECT topic, NULL::VARCHAR AS message_key, payload FROM encoded_outboxes
