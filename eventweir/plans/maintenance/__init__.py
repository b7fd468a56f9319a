"""Jobs that append to, audit and repair the stored tables."""
