"""Reference SQL for the plans' results, in the DuckDB dialect.

Each package keeps its statements in its ``sql`` folder. They are written for clarity rather than
scale and share no logic with the jobs, so they serve as a readable specification and a way to
validate results. In a file, ``@name`` expands to the named statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Map each statement name to its file, including statements used only as subqueries."""
    return {
        path.stem: path
        for path in sorted(Path(__file__).parents[1].glob("*/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query over the dump's tables."""
    return expand_references(statement_files()[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Recursively replace each ``@name`` reference with its statement in parentheses."""
    return re.sub(r"@(\w+)", lambda match: f"(\n{load_statement(match[1])})", sql)
