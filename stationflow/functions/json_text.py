"""Strict parsing of JSON documents with dynamic keys.

Documents are parsed one level at a time: an object becomes a map whose values are either JSON text or unquoted string
content. This module works around four ways in which ``from_json`` alone is too lenient for that:

* it ignores trailing content after the first value, so each document is parsed with a sentinel that must follow it;
* it cannot allow an unquoted ``NaN`` without also allowing ``Infinity`` and ``+INF``, so a separate check rejects those
  outside strings;
* it keeps duplicate keys and lookups return the first occurrence, whereas the last should take precedence;
* it returns the string ``"[1]"`` and the array ``[1]`` as the same text, so such strings are escaped with a leading
  space before parsing, which :func:`as_text` removes.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.functions import ColumnOrName, as_column

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_OBJECT_SCHEMA = "map<string,string>"
_END_MARKER = "end of the document"
_BRACKETED_STRING_START_PATTERN = r'"(?= *+(?:[\[{]|\\u00[57][bB]))(?<!\\")'
_UNQUOTED_INFINITY_PATTERN = r'(?s)\A(?:[^"I]++|"(?:[^"\\]++|\\.)*+")*+I'


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _parse_strict_json(body: ColumnOrName, open_bracket: str, schema: str) -> Column:
    escaped = F.regexp_replace(body, _BRACKETED_STRING_START_PATTERN, '" ')
    wrapped = F.concat(F.lit("["), escaped, F.lit(f',{{"{_END_MARKER}":1}}]'))

    def extract_single_value(values: Column) -> Column:
        has_end_marker = F.get(values, 1).cast("string").contains(_END_MARKER)
        return F.when((F.size(values) == 2) & has_end_marker, values[0])

    parsed = evaluate_once(
        F.from_json(wrapped, f"array<{schema}>", _JSON_OPTIONS), extract_single_value
    )
    text = as_column(body)
    has_unquoted_infinity = text.contains("I") & text.rlike(_UNQUOTED_INFINITY_PATTERN)
    return F.when(
        text.rlike(rf"\A\s*+\{open_bracket}") & ~has_unquoted_infinity, parsed
    )


def parse_object_document(body: ColumnOrName) -> Column:
    """Parse a document into a map. Return null unless it is exactly one well-formed JSON object."""
    return evaluate_once(_parse_strict_json(body, "{", _OBJECT_SCHEMA), last_key_wins)


def parse_array_document(body: ColumnOrName) -> Column:
    """Return a document's JSON text if it is exactly one well-formed array, otherwise null."""
    return _parse_strict_json(body, "[", "string")


def last_key_wins(members: Column) -> Column:
    """Deduplicate the keys of a parsed object, keeping the last occurrence of each."""

    def keep_last_per_key(entries: Column) -> Column:
        deduplicated = F.filter(
            entries,
            lambda entry, i: ~entry["key"].eqNullSafe(F.get(entries, i + 1)["key"]),
        )
        return F.map_from_entries(deduplicated["member"])

    indexed = F.transform(
        F.map_entries(members),
        lambda member, i: F.struct(
            member["key"].alias("key"), i, member.alias("member")
        ),
    )
    has_duplicates = F.size(F.array_distinct(F.map_keys(members))) < F.size(members)
    return F.when(
        has_duplicates, evaluate_once(F.sort_array(indexed), keep_last_per_key)
    ).otherwise(members)


def is_array(value: Column) -> Column:
    """Check whether a member's value is a JSON array."""
    return value.startswith("[")


def is_object(value: Column) -> Column:
    """Check whether a member's value is a JSON object."""
    return value.startswith("{")


def parse_object_entries(value: Column) -> Column:
    """Parse a nested object, preserving member order and duplicate keys. Return null for any other value."""
    return F.when(is_object(value), F.from_json(value, _OBJECT_SCHEMA, _JSON_OPTIONS))


def parse_object(value: Column) -> Column:
    """Parse a nested object into a map with unique keys for lookups. Return null for any other value."""
    return evaluate_once(parse_object_entries(value), last_key_wins)


def parse_object_array(array_text: ColumnOrName) -> Column:
    """Parse a JSON array into an array of maps. Return null if any element is a JSON null or other non-object."""
    return evaluate_once(
        F.from_json(array_text, f"array<{_OBJECT_SCHEMA}>", _JSON_OPTIONS),
        lambda elements: F.when(
            F.forall(elements, lambda x: x.isNotNull()),
            F.transform(elements, last_key_wins),
        ),
    )


def as_text(value: Column) -> Column:
    """Restore the original key or string value by removing the escape space added before parsing."""
    return F.regexp_replace(value, r"\A (?= *+[\[{])", "")


def parse_string_array(value: Column) -> Column:
    """Parse a nested array of strings. Return null for any other value."""
    return F.when(
        is_array(value),
        F.transform(F.from_json(value, "array<string>", _JSON_OPTIONS), as_text),
    )
