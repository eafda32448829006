"""Load the reference SQL, in DuckDB's dialect, that defines each job's expected output.

Each package keeps these statements in its ``sql`` directory. They are written for clarity rather
than speed, and the tests compare Spark job output against their results. A ``${name}`` placeholder
expands to the named statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load a statement and expand placeholders. It expects views named after the input tables."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])}\n)", sql
    )
