"""Independent DuckDB SQL implementations of the named queries, used as a reference in tests.

Each file defines one relation. A first line such as ``-- uses: a b`` declares its dependencies,
and ``${name}`` expands to the contents of another file.
"""

import re
from importlib.resources import files

USES_DIRECTIVE = "-- uses:"


def list_relation_names() -> list[str]:
    """Return the names of all relations: the queries and their shared intermediate steps."""
    file_names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement that computes a relation from the input tables."""
    ctes = [
        f"{relation} AS MATERIALIZED (\n{_load_sql(relation)})"
        for relation in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _load_sql(name: str) -> str:
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: _load_sql(match[1]), sql)


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _load_sql(name).partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(USES_DIRECTIVE).split()
        if first_line.startswith(USES_DIRECTIVE)
        else []
    )
    all_deps = [
        relation for dep in direct_deps for relation in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))
