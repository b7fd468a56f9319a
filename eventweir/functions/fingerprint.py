"""Content hashing for identifying payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower, octet_length, sha1, unhex


def fingerprint(payload: Column | str) -> Column:
    """Return the 20-byte SHA-1 digest of the UTF-8 payload. Null is hashed as an empty string."""
    digest = unhex(sha1(coalesce(payload, lit(""))))
    # The digest is never null, but Catalyst recomputes it for a join's null check unless it is marked non-nullable.
    return coalesce(digest, lit(b""))


def as_hex(digest: Column | str) -> Column:
    """Format a digest as lowercase hex, as shown in reports."""
    return lower(F.hex(digest))


def utf8_length(payload: Column | str) -> Column:
    """Return the payload length in bytes, or 0 if it is null."""
    return coalesce(octet_length(payload), lit(0)).cast("bigint")
