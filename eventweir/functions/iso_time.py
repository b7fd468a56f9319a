"""Parse the ISO 8601 subset allowed in payloads: `yyyy-MM-dd[THH:mm[:ss[.fraction]][zone]]`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, when

_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_HOURS_MINUTES = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECONDS = r":[0-5]\d(?:\.\d{1,16})?"
_ZONE = r"(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))"

# Defaults for omitted timestamp components.
_DEFAULTS_BY_PATTERN = {
    r"^.{10}$": "T00:00",
    r"^.{16}(?!:)": ":00",
    r"^.{16}[\d:.]+$": "Z",
}

# Producer timestamp format: UTC, always with six fractional digits.
WIRE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def parse_iso_time(text: Column, allow_space: bool = False) -> Column:
    """Parse `text` as a timestamp truncated to microseconds, or return null if the format or date is invalid.

    The time zone defaults to UTC. With `allow_space`, a single space may replace the `T` separator.

    Spark's cast accepts many other formats, so the input is validated with a regex. The cast also defaults to the
    session time zone and rejects a zone directly after the minutes, so omitted components are filled in first.
    """
    separator = "[T ]" if allow_space else "T"
    is_complete = text.rlike(rf"^{_DATE}{separator}{_HOURS_MINUTES}{_SECONDS}{_ZONE}\z")
    is_well_formed = text.rlike(
        rf"^{_DATE}(?:{separator}{_HOURS_MINUTES}(?:{_SECONDS})?{_ZONE}?)?\z"
    )
    normalized = text
    for pattern, default in _DEFAULTS_BY_PATTERN.items():
        normalized = regexp_replace(normalized, pattern, f"$0{default}")
    return coalesce(when(is_complete, text), when(is_well_formed, normalized)).try_cast(
        "timestamp_ltz"
    )
