"""Job settings, validated on construction so that errors surface before anything is read or written."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from eventweir.sources.tables import ERRORS, Table, archive_table
from eventweir.topics import SESSION_TOPICS, Topic

DEFAULT_GROUP = "ingest"


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid."""


@dataclass(frozen=True)
class FlushPolicy:
    """A batch is flushed when it reaches `batch_size` messages, including invalid ones, or after `timeout`."""

    batch_size: int = 500_000
    timeout: timedelta = timedelta(minutes=1)

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise SettingsError(f"batch_size must be at least 1, not {self.batch_size}")
        if self.timeout < timedelta(milliseconds=1):
            raise SettingsError(
                f"timeout must be at least a millisecond, not {self.timeout}"
            )

    @property
    def timeout_micros(self) -> int:
        return self.timeout // timedelta(microseconds=1)

    @property
    def timeout_millis(self) -> int:
        return self.timeout // timedelta(milliseconds=1)


@dataclass(frozen=True)
class Subscription:
    """The topics a consumer subscribes to, and the consumer group under which it commits offsets."""

    topics: tuple[Topic, ...] = SESSION_TOPICS
    group: str = DEFAULT_GROUP

    def __post_init__(self) -> None:
        _require_non_blank(group=self.group)
        if not self.topics:
            raise SettingsError("at least one topic is required")
        topic_names = [topic.name for topic in self.topics]
        table_names = [
            ERRORS.name,
            *[name for t in self.topics for name in (t.table, archive_table(t).name)],
        ]
        for name in topic_names:
            _require_non_blank(topic=name)
        if len(set(topic_names)) < len(topic_names):
            raise SettingsError(f"topic names repeat: {topic_names}")
        if len(set(table_names)) < len(table_names):
            raise SettingsError(f"table names repeat: {table_names}")


@dataclass(frozen=True)
class BackfillSettings:
    """Input and output settings for a batch backfill.

    Attributes:
        log: Parquet table of delivered rows.
        commits: Parquet table of committed offsets.
        store: Root folder of the table store to update.
        seed: Existing Parquet tables used to initialize a new store.
        subscription: The topics and the consumer group.
    """

    log: str
    commits: str
    store: str
    seed: Mapping[Table, str] = field(default_factory=dict)
    subscription: Subscription = field(default_factory=Subscription)

    def __post_init__(self) -> None:
        _require_non_blank(log=self.log, commits=self.commits, store=self.store)
        store_path = f"{self.store.rstrip('/')}/"
        for input_path in (self.log, self.commits, *self.seed.values()):
            if store_path.startswith(f"{input_path.rstrip('/')}/"):
                raise SettingsError(
                    f"the store {self.store} lies inside the input {input_path}"
                )


def _require_non_blank(**values: str) -> None:
    for name, value in values.items():
        if not isinstance(value, str) or not value.strip():
            raise SettingsError(f"{name} is required")
