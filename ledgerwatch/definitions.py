"""Reference queries that define each job's expected output, in DuckDB SQL.

The queries live in each package's ``sql`` directory. They favour clarity over scalability, and
the tests compare the Spark jobs against them. A ``${name}`` placeholder expands to the query of
that name, as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

DEFINITIONS_DIR = Path(__file__).parent


def load_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Return the fully expanded SQL of each query by name. Queries use warehouse table names."""
    roots = (DEFINITIONS_DIR, *extra_dirs)
    queries = {
        file.stem: file.read_text("utf-8")
        for root in roots
        for file in root.rglob("*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{expand(match[1])})", queries[name]
        )

    return {name: expand(name) for name in queries}
