"""Parse shop events from JSON messages and serialise rows as messages."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

from clickmill.functions.text import ColumnOrName, as_column

EVENT_FIELDS = ("event_type", "category", "item_id", "item_price", "timestamp", "uid")
VIEW, BUY = "view", "buy"

_EVENT_SCHEMA = (
    "struct<" + ", ".join(f"{field}: string" for field in EVENT_FIELDS) + ">"
)
_ENVELOPE_SCHEMA = f"values array<{_EVENT_SCHEMA}>, broken string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Random token that distinguishes text injected during parsing from the original payload.
_NUMBER_SENTINEL = secrets.token_hex(8)

# From the previous match, skip strings, plain integers and punctuation, then capture any other numeric value.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?!-0)-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
    r"(?=\s*+[,}\]])"
)


def parse_event(value: ColumnOrName) -> Column:
    """Parse the six event fields as strings. Return null unless the message is exactly one UTF-8 JSON object.

    ``from_json`` alone is not enough. It reformats numbers (``1711919804190.5`` as ``1.7119198041905E12``),
    so floats are first quoted and prefixed with a sentinel. It also ignores content after the first value,
    so the message is wrapped in an array that must end with an appended sentinel record.
    """
    payload = regexp_replace(
        try_validate_utf8(as_column(value).cast("string")),
        _NEXT_FLOAT_PATTERN,
        f'$1"{_NUMBER_SENTINEL}$2"',
    )
    wrapped = concat(
        lit('{"values":['), payload, lit(f',{{"uid":"{_NUMBER_SENTINEL}"}}]}}')
    )
    # Bind the parsed value to a lambda variable so the JSON is parsed once, however often it is referenced.
    return transform(
        array(from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)),
        _extract_single_event,
    )[0]


def _extract_single_event(envelope: Column) -> Column:
    values = envelope["values"]
    is_valid = (
        envelope["broken"].isNull()
        & (size(values) == 2)
        & (get(values, 1)["uid"] == _NUMBER_SENTINEL)
    )
    event = get(values, 0)
    fields = (_strip_sentinel(event[name]).alias(name) for name in EVENT_FIELDS)
    return when(is_valid & event.isNotNull(), struct(*fields))


def _strip_sentinel(field: Column) -> Column:
    return when(
        field.contains(_NUMBER_SENTINEL),
        regexp_replace(field, f'"?{_NUMBER_SENTINEL}([^"]*)"?', "$1"),
    ).otherwise(field)


def is_view() -> Column:
    """Check whether ``event_type`` is exactly ``view``, using null-safe equality."""
    return col("event_type").eqNullSafe(VIEW)


def is_buy() -> Column:
    """Check whether ``event_type`` is exactly ``buy``, using null-safe equality."""
    return col("event_type").eqNullSafe(BUY)


def is_view_or_buy() -> Column:
    """Check whether the event is a view or a buy, the two types that are archived and counted."""
    return col("event_type").isin(VIEW, BUY)


def to_json_message() -> Column:
    """Serialise the row as a JSON ``value`` column, preserving column order and omitting null fields."""
    return to_json(struct("*"), {"ignoreNullFields": "true"}).alias("value")
