"""Reference SQL statements for the jobs' results, kept as .sql files next to the job code.

They are written for DuckDB over the raw tables, favoring simplicity over scalability.
The tests compare each job's output with its statement. A file with a `-- uses: a, b` line may read the
results of `a.sql` and `b.sql` as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses:(.*)", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of a statement and its transitive dependencies, in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(",")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte
                    for dep in direct_deps
                    for cte in _resolve_dependencies(dep.strip())
                ),
                name,
            ]
        )
    )


def has_statement(name: str) -> bool:
    return name in _load_statements()


def statement(name: str) -> str:
    """Return the named statement as a self-contained query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_statements()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
