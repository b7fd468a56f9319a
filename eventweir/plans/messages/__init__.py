"""Jobs that decode, route and profile the messages in the log."""
