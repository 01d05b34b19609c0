"""Load the DuckDB SQL equivalent of a job or report."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def load_equivalent_sql(query: Callable) -> str | None:
    """Load the `.sql` file named after `query` from its directory, or return None if missing.

    Each `${name}` placeholder expands to the package's `name.sql` as a subquery.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_sql_template(path) if path.exists() else None


def _expand_sql_template(path: Path) -> str:
    def render_subquery(placeholder: re.Match) -> str:
        (subquery_path,) = Path(__file__).parent.rglob(f"{placeholder[1]}.sql")
        return f"(\n{_expand_sql_template(subquery_path)})"

    return re.sub(r"\$\{(\w+)\}", render_subquery, path.read_text(encoding="utf-8"))
