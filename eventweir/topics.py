"""Topic definitions: payload schemas and storage options.

A `Topic` fully describes an event type to the shared code. Decoding, validation, encoding, merging
and the table definitions are derived from it, so adding an event type only requires a new instance.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

# Columns used by the log, decoded rows and state tables. Payload fields must not map to them.
_RESERVED_COLUMNS = frozenset(
    "topic partition_no log_offset broker_ts payload payload_sha1 message_no reason bad_column"
    " match_key key_sha1 newest_stamp outcome insert_date update_date".split()
)


@dataclass(frozen=True)
class TextField:
    """A required JSON string of at most `max_length` code points."""

    name: str
    column: str
    max_length: int

    sql_type = "string"


@dataclass(frozen=True)
class TimeField:
    """A required JSON string that holds an ISO 8601 timestamp."""

    name: str
    column: str

    sql_type = "timestamp"


Field = TextField | TimeField


@dataclass(frozen=True)
class Topic:
    """The schema and storage options for an event type.

    Attributes:
        name: The topic's exact name on the broker.
        table: Name of the current-state table; the archive and the ID column are named after it.
        fields: The payload's fields in the order that producers write them. Exactly one must be a
            timestamp, which determines event order.
        key: Column of the text field used as the state table's key.
        stamp_updates: Whether a newer event also sets `update_date`.
        loose_keys: Whether key matching ignores case and trailing spaces.
        round_times: Whether timestamps are rounded to 1/300 second before they are compared and stored.
    """

    name: str
    table: str
    fields: tuple[Field, ...]
    key: str = "session_id"
    stamp_updates: bool = False
    loose_keys: bool = False
    round_times: bool = False

    def __post_init__(self) -> None:
        if sum(isinstance(field, TimeField) for field in self.fields) != 1:
            raise ValueError(f"topic {self.name!r} needs exactly one time field")
        if self.key not in (field.column for field in self.text_fields):
            raise ValueError(
                f"the key {self.key!r} of topic {self.name!r} is none of its text fields"
            )
        field_names = {field.name for field in self.fields}
        if not len(field_names) == len(set(self.columns)) == len(self.fields):
            raise ValueError(f"topic {self.name!r} repeats a field name or a column")
        if reserved := set(self.columns) & {*_RESERVED_COLUMNS, self.id_column}:
            raise ValueError(
                f"topic {self.name!r} uses the reserved columns {sorted(reserved)}"
            )
        for identifier in (self.table, *self.columns, *field_names):
            if not (identifier.isascii() and identifier.isidentifier()):
                raise ValueError(
                    f"{identifier!r} in topic {self.name!r} is not a plain identifier"
                )

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def text_fields(self) -> list[TextField]:
        return [field for field in self.fields if isinstance(field, TextField)]

    @property
    def time_field(self) -> TimeField:
        return next(field for field in self.fields if isinstance(field, TimeField))

    @property
    def time(self) -> str:
        """Name of the event-time column."""
        return self.time_field.column

    @property
    def attributes(self) -> list[str]:
        """Non-key text columns, which are set by a key's first event and never updated."""
        return [field.column for field in self.text_fields if field.column != self.key]

    @property
    def id_column(self) -> str:
        return f"{self.table}_id"


def fields_by_column(topics: Iterable[Topic]) -> dict[str, Field]:
    """Map each column in `topics` to its first field. A shared column must have the same type in every topic."""
    fields: dict[str, Field] = {}
    for field in (field for topic in topics for field in topic.fields):
        if fields.setdefault(field.column, field).sql_type != field.sql_type:
            raise ValueError(
                f"column {field.column!r} is text in one topic and a time in another"
            )
    return fields


EMAIL = TextField("Email", "email", max_length=100)
TIME = TimeField("Time", "event_time")
SESSION_ID = TextField("SessionId", "session_id", max_length=50)

LOGIN = Topic("LogIn", table="login", fields=(EMAIL, TIME, SESSION_ID))
LOGOUT = Topic("LogOut", table="logout", fields=(SESSION_ID, TIME), stamp_updates=True)
SESSION_TOPICS = (LOGIN, LOGOUT)
