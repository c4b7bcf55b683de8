"""Reference SQL definitions for validating query results on a second engine."""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)\}")


def load_sql_definition(name: str) -> str:
    """Load the named SQL file, recursively expanding each ``{other_name}`` into a subquery."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", path.read_text("utf-8")
    )
