"""Jobs that ingest the topics into the five stored tables."""
