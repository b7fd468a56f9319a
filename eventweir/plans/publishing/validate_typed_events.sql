SELECT topic, message_no, violation[1] AS reason, violation[2] AS bad_column FROM checked_outboxes
