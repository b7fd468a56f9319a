"""Strict JSON (RFC 8259) parsing using Spark's built-in parser.

`from_json` is too lenient for validation: it ignores trailing content after the first value and cannot
distinguish the number `5` from the string `"5"`. Two preprocessing steps address this.

* Every string is prefixed with a marker character. A parsed value, called a *token* here, is then either
  a marked, unescaped string or the JSON text of another type, and its first character identifies the type.
* The input is wrapped in an array that ends with a random sentinel. The input contains exactly one value
  if and only if the sentinel is the second element.

The parser fails on field names longer than 50,000 characters and when copying values nested 1,000 levels deep.
Long inputs that fail to parse are therefore retried with a slower fallback that has neither limit.
"""

from __future__ import annotations

import re
import secrets
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    concat,
    create_map,
    element_at,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from eventweir.functions.binding import let

NULL_TOKEN = "null"

_STRING_MARKER = "="
_SENTINEL_KEY = secrets.token_hex(8)
_UNLIMITED = 2**31 - 1
_STRING_LITERAL = r'(?s)"([^"\\]*(?:\\.[^"\\]*)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNumLen", "maxStringLen", "maxNestingDepth"], str(_UNLIMITED)),
}
# Inputs shorter than this cannot hit a parser limit.
_LONG_TEXT_BYTES = 1_000
_VALID_STRINGS_PATTERN = (
    r'^(?:[^"]++|"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+")*+\z'
)
_LEXEME = r'"(?:[^"\\]++|\\.)*+"|[^\s"\[\]{}:,]++|\S'
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "n": "null",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}

# Printable ASCII except double quote and backslash. Java regexes match an explicit list faster than ranges.
_PLAIN_CHARACTERS = "".join(
    chr(code) for code in range(0x20, 0x7F) if chr(code) not in '"\\'
)
_PLAIN_STRING = f'"[{re.escape(_PLAIN_CHARACTERS)}]*"'


@dataclass(frozen=True)
class JsonObject:
    """Top-level members of a parsed JSON object, as parallel arrays of name and value tokens. Names may repeat."""

    names: Column
    values: Column

    def token(self, name: Column, ignore_case: bool = False) -> Column:
        """Return the token of the last member called `name`, or null if absent. `ignore_case` is ASCII-only."""
        names = self.names
        name = concat(lit(_STRING_MARKER), name)
        if ignore_case:
            names = transform(names, _ascii_lower)
            name = _ascii_lower(name)
        return self._last(names, name)

    def types(self) -> Column:
        """Return an array with one `(name, type)` struct per distinct name, using the type of its last value."""

        def build_type_entry(name: Column) -> Column:
            return struct(
                token_text(name).alias("name"),
                token_type(self._last(self.names, name)).alias("type"),
            )

        return transform(array_distinct(self.names), build_type_entry)

    def _last(self, names: Column, name: Column) -> Column:
        position_from_end = array_position(reverse(names), name).cast("int")
        value = element_at(self.values, -position_from_end)
        return when(array_contains(names, name), coalesce(value, lit(NULL_TOKEN)))


def parse_object(text: Column, extract: Callable[[JsonObject], Column]) -> Column:
    """Parse `text` and apply `extract` to the result. Return null unless `text` is exactly one JSON object."""

    def extract_if_parsed(members: Column) -> Column:
        return when(
            members.isNotNull(),
            extract(JsonObject(members["names"], members["values"])),
        )

    members = coalesce(
        _parse_members(text),
        when(octet_length(text) > _LONG_TEXT_BYTES, _parse_members_unlimited(text)),
    )
    # Each parse error incurs the cost of an exception, so skip input that cannot be an object.
    return when(text.contains("}"), let(members, extract_if_parsed))


def _parse_members(text: Column) -> Column:
    def extract_if_single_value(values: Column) -> Column:
        members = struct(
            map_keys(values[0]).alias("names"), map_values(values[0]).alias("values")
        )
        return when(get(values, 1)[_SENTINEL_KEY].isNotNull(), members)

    return let(
        from_json(
            _wrap_with_sentinel(_mark_strings(text)),
            "array<map<string,string>>",
            _STRICT_JSON_OPTIONS,
        ),
        extract_if_single_value,
    )


def _parse_members_unlimited(text: Column) -> Column:
    """Like `_parse_members`, but avoid the parser's limits on field name length and nesting depth.

    The input is validated with its strings emptied, then rewritten so that each name and value is an object
    with a `token` and optional `children`. The parser therefore never reads the original names as field names,
    and skips nested values instead of copying them.
    """

    def to_node(lexeme: Column) -> Column:
        return (
            when(
                lexeme.isin("[", "{"),
                concat(lit('{"token":"'), lexeme, lit('","children":[')),
            )
            .when(lexeme.isin("]", "}"), "]}")
            .when(lexeme.isin(":", ","), ",")
            .otherwise(concat(lit('{"token":'), lexeme, lit("}")))
        )

    def split_names_and_values(tokens: Column) -> Column:
        names = F.filter(tokens, lambda _, i: i % 2 == 0)
        values = F.filter(tokens, lambda _, i: i % 2 == 1)
        return struct(names.alias("names"), values.alias("values"))

    skeleton = regexp_replace(text, _STRING_LITERAL, '""')
    parsed_skeleton = from_json(
        _wrap_with_sentinel(skeleton),
        f"array<struct<`{_SENTINEL_KEY}`:int>>",
        _STRICT_JSON_OPTIONS,
    )
    is_object = (
        text.rlike(r"^\s*\{")
        & text.rlike(_VALID_STRINGS_PATTERN)
        & get(parsed_skeleton, 1)[_SENTINEL_KEY].isNotNull()
    )
    tree_json = array_join(
        transform(regexp_extract_all(_mark_strings(text), lit(_LEXEME), 0), to_node), ""
    )
    top_level_tokens = from_json(
        tree_json, "children array<struct<token:string>>", _STRICT_JSON_OPTIONS
    )["children"]["token"]
    return when(is_object, let(top_level_tokens, split_names_and_values))


def _mark_strings(text: Column) -> Column:
    return regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1')


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(lit("["), text, lit(f',{{"{_SENTINEL_KEY}":0}}]'))


def token_text(token: Column) -> Column:
    """Return the value of a string token, or null for any other type."""
    return when(
        token.startswith(_STRING_MARKER),
        substring(token, len(_STRING_MARKER) + 1, _UNLIMITED),
    )


def token_type(token: Column) -> Column:
    """Return the token's JSON type: string, number, boolean, null, array or object."""
    type_map = create_map(
        *[lit(item) for pair in _TYPE_BY_FIRST_CHARACTER.items() for item in pair]
    )
    return coalesce(type_map[substring(token, 1, 1)], lit("number"))


def is_plain(
    text: Column, names: Sequence[str], extras_except: Sequence[str] | None = None
) -> Column:
    """Check whether `text` matches the canonical producer format, which can be read without a JSON parser.

    The format is an object with the ASCII string fields `names` in order, without whitespace or escapes. If
    `extras_except` is given, extra string and integer fields may follow, provided their names are in neither list.
    """
    members_pattern = ",".join(f'"{name}":{_PLAIN_STRING}' for name in names)
    if extras_except is not None:
        reserved_pattern = "|".join([*names, *extras_except])
        members_pattern += rf'(?:,(?!"(?:{reserved_pattern})"){_PLAIN_STRING}:(?:{_PLAIN_STRING}|0|[1-9]\d*))*+'
    return text.rlike(rf"^\{{{members_pattern}\}}\z")


def read_plain(
    text: Column, names: Sequence[str], extract: Callable[[list[Column]], Column]
) -> Column:
    """Apply `extract` to the values of `names`. `text` must satisfy `is_plain`, so each such field has four quotes."""
    return let(
        split(text, '"'),
        lambda parts: extract([parts[4 * index + 3] for index in range(len(names))]),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
