"""Jobs that upsert events into the current-state tables or audit the resulting changes."""
