"""DuckDB reference queries for validating the results of the Spark plans.

Each query is stored in the ``sql`` folder next to its Spark implementation, in a file named after
what it computes. They are written for clarity, not scale. In a file, ``{name}`` expands to the
statement in ``name.sql`` as a subquery, and ``rounded_ratio(a, b)`` expands to the exact quotient
of two columns, rounded half away from zero to two decimals. Input tables must be registered as
views under their own names.
"""

import re
from functools import cache
from pathlib import Path

_SUBQUERY = re.compile(r"\{([a-z_]+)\}")
_RATIO = re.compile(r"rounded_ratio\((\w+), (\w+)\)")


def _exact_ratio_sql(match: re.Match) -> str:
    a, b = (f"CAST({column} * 100 AS HUGEINT)" for column in match.groups())
    hundredths = f"sign({a}) * sign({b}) * ((200 * abs({a}) + abs({b})) // nullif(2 * abs({b}), 0))"
    return f"(CAST({hundredths} AS DECIMAL(34,0)) * 0.01)"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return name in _find_sql_files()


def load_sql_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its subquery placeholders."""
    sql = _RATIO.sub(
        _exact_ratio_sql, _find_sql_files()[name].read_text(encoding="utf-8")
    )
    return _SUBQUERY.sub(lambda match: f"(\n{load_sql_statement(match[1])})", sql)
