"""Reference SQL, in the DuckDB dialect, that defines each query's expected result.

Statements are stored in a `sql` folder next to the code they describe. They favour obvious correctness
over performance, and the tests compare each query against its statement. A `{{name}}` placeholder
expands to the text of another statement.
"""

import re
from functools import cache
from pathlib import Path


def statement(name: str) -> str:
    """Return the named SQL statement with all placeholders expanded."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"\n{statement(match[1])}", template)


def has_sql_statement(name: str) -> bool:
    """Return whether the query has reference SQL. Sketches, samples and trained models have no SQL equivalent."""
    return name in _files()


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
