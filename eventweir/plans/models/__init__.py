"""Jobs that train models on the stored tables and the log."""
