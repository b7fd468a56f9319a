"""Jobs that run the streaming monitors over a stored log."""
