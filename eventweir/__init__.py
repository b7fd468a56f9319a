"""Turn multi-topic JSON event logs into current-state tables, raw archives and dead letters on Spark."""

from eventweir.topics import LOGIN, LOGOUT, SESSION_TOPICS, TextField, TimeField, Topic

__all__ = ["LOGIN", "LOGOUT", "SESSION_TOPICS", "TextField", "TimeField", "Topic"]
