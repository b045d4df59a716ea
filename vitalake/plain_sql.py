"""Single-node reference SQL (DuckDB dialect) that defines the expected output of each job.

The files in each package's ``sql`` folder favour readability over speed and share no code with the Spark
jobs, so the test suite can compare the two. ``${name}`` in a file is a placeholder for another file's query.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def plain_sql(name: str) -> str:
    """Load the query ``name`` with all placeholders expanded. It reads from views named after the source tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)}", lambda match: f"(\n{plain_sql(match[1])})", template)
