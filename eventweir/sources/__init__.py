"""Data sources and sinks: input tables, topics, the table store and relational databases."""
