"""Reference DuckDB SQL that documents each query's result and is used to cross-check the Spark code.

Statements are stored in the ``sql`` directory of the package that defines the query. They reference the
ten input tables by name, and a ``{{name}}`` placeholder expands to another statement as a subquery.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _FILES


def load_statement(name: str) -> str:
    """Load the named statement, recursively expanding placeholders into a self-contained query."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
