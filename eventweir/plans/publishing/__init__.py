"""Jobs that validate outbox events and publish them to topics."""
