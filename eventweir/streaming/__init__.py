"""Structured Streaming jobs: the consumer, the producer and the topic monitors."""
