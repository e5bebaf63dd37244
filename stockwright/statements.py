"""Reference DuckDB SQL statements used to validate job results.

Each statement is stored in the ``sql`` folder next to its job. A ``$name`` placeholder expands to
the statement of that name, and a CTE with the same name as an input table shadows that table.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def list_statement_names() -> list[str]:
    return sorted(_find_sql_files())


def render_statement(name: str) -> str:
    """Render a SQL statement, recursively inlining its dependencies."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    substitutions = {
        dependency: f"\n{render_statement(dependency)}"
        for dependency in template.get_identifiers()
    }
    return template.substitute(substitutions)
