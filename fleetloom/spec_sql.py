"""Reference queries that define each job's expected result, in DuckDB SQL over the source tables.

The files live in the ``sql`` directory of each job's package. They favour obvious correctness over
performance and use the default settings. ``{{name}}`` includes another file as a subquery, and
``{{name as of 2024-12-31}}`` includes it with a different reporting date.
"""

import re
from datetime import date
from pathlib import Path

from fleetloom.settings import AS_OF

_SQL_PATHS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(?P<name>\w+)(?: as of (?P<day>[\d-]+))?\}\}")


def has_spec(name: str) -> bool:
    """Return whether the named job has a reference query."""
    return name in _SQL_PATHS


def spec_sql(name: str, as_of: date | str = AS_OF) -> str:
    """Return a job's reference query for a reporting date, with all includes expanded."""
    query = _INCLUDE_PATTERN.sub(
        _expand_include, _SQL_PATHS[name].read_text(encoding="utf-8")
    )
    return query.replace(str(AS_OF), str(as_of))


def _expand_include(include: re.Match[str]) -> str:
    return f"(\n{spec_sql(include['name'], include['day'] or AS_OF)})"
