"""Reference SQL definitions of the job outputs.

Each subject area has a ``sql`` directory next to its code, with one DuckDB query per result that refers to
the input tables by name. Definitions are written for clarity rather than scale. The tests validate every
job against its definition, and analysts can run one on an extract to check a figure.
"""

import re
from pathlib import Path

_DEFINITION_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def load_sql_definition(name: str) -> str:
    """Load the SQL definition ``name`` and expand its placeholders."""
    path = next(Path(__file__).parent.glob(f"**/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"There is no SQL definition named {name}.")
    return expand_definitions(path.read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with that definition as a subquery."""
    return _DEFINITION_PLACEHOLDER.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
