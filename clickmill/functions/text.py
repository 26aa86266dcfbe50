"""Build labels and parse numbers from inconsistently formatted text."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    lit,
    lower,
    regexp_extract,
    replace,
)

ColumnOrName = Column | str

# A decimal number with an optional sign and fraction. Group 1 captures the integer part.
DECIMAL_PATTERN = r"^([+-]?[0-9]+)(?:\.[0-9]+)?\z"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*column_names: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in column_names))


def apply_replacements(text: ColumnOrName, replacements: dict[str, str]) -> Column:
    """Apply literal string replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return as_column(text)


def slugify(text: ColumnOrName) -> Column:
    """Normalise spelling variants by lowercasing and replacing spaces and hyphens with underscores."""
    return apply_replacements(lower(text), {" ": "_", "-": "_"})


def category_label(category: ColumnOrName, prefix: str) -> Column:
    """Build the mart column name for a category, such as ``shop_garden_tools``."""
    return concat(lit(prefix), slugify(category))


def item_label(event_type: ColumnOrName, item_id: ColumnOrName) -> Column:
    """Build the matrix column name for an event type and item, such as ``view_garden_tools_7``."""
    return slugify(concat(event_type, lit("_"), item_id))


def parse_truncated_integer(text: ColumnOrName) -> Column:
    """Parse a decimal string, truncating it to an integer. ``12,50``, ``1e3`` and ``n/a`` return null."""
    return regexp_extract(text, DECIMAL_PATTERN, 1).try_cast("bigint")


def json_literal(value: object, schema: str) -> Column:
    """Build a single literal from a large list or mapping. ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), schema)


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, since labels may contain dots and backticks."""
    return "`" + name.replace("`", "``") + "`"
