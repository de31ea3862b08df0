"""Reference DuckDB SQL implementations of the built-in queries.

The statements favour clarity over efficiency, so that they validate the Spark plans
independently. Each file is one SELECT and can reference any other file by name. ``{name}`` instead inlines
that file as a subquery, where it uses the ``settings`` and ``source_rows`` of the enclosing WITH clause.

``common/`` holds shared CTEs, and ``exact/`` the ground truth used to evaluate estimates and models.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SQL_FILES = {path.stem: path for path in _SQL_DIR.rglob("*.sql")}
_INPUTS = ["settings", "source_rows"]


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SELECT statement over the input tables."""
    return _wrap_with_ctes(_INPUTS, _render_subquery(name))


def _render_subquery(name: str) -> str:
    return _wrap_with_ctes(_resolve_dependencies(name), _render_template(name))


def _wrap_with_ctes(cte_names: list[str], select_sql: str) -> str:
    definitions = ",\n".join(
        f"{name} AS (\n{_render_template(name)})" for name in cte_names
    )
    return (
        f"WITH {definitions}\nSELECT * FROM (\n{select_sql})\n"
        if cte_names
        else select_sql
    )


def _render_template(name: str) -> str:
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{_render_subquery(match[1])})",
        _SQL_FILES[name].read_text(),
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return the direct and transitive dependencies of ``name`` in topological order."""
    references = re.findall(r"(?:FROM|JOIN) (\w+)", _SQL_FILES[name].read_text())
    direct_deps = [
        ref for ref in references if ref in _SQL_FILES and ref not in _INPUTS
    ]
    return list(
        dict.fromkeys(
            relation
            for dep in direct_deps
            for relation in [*_resolve_dependencies(dep), dep]
        )
    )
