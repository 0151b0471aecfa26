"""Load the reference SQL definitions from each package's ``sql`` directory.

A definition expresses a job's expected result in plain DuckDB SQL over the input tables and is not
optimized for scale. Jobs never run it; it serves as documentation and as a reference for the tests.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+\.\w+) \}\}")


def expand_includes(sql: str) -> str:
    """Replace each ``{{ package.name }}`` placeholder with the referenced definition as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_definition(match[1])}\n)", sql)


def load_definition(name: str) -> str:
    """Return the SQL for a definition such as ``"analytics.top_emitters"``, with includes expanded."""
    package, stem = name.split(".")
    return expand_includes(
        (files("airledger") / package / "sql" / f"{stem}.sql").read_text(
            encoding="utf-8"
        )
    )
