"""What the jobs return, restated in DuckDB's SQL so that tests can compare the two.

Each file in `sql/` is named for its job and reads the exported tables as views. `{{name}}`
stands for the text of another file; those in `sql/parts/` are shared steps, and their comments
say which relations or values they expect from the query around them.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def list_sql_jobs() -> list[str]:
    return sorted(path.stem for path in SQL_FOLDER.glob("*.sql"))


def load_sql(name: str, *other_folders: Path) -> str:
    """The self-contained query of this name."""
    for folder in (SQL_FOLDER, SQL_FOLDER / "parts", *other_folders):
        path = folder / f"{name}.sql"
        if path.exists():
            text = path.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}", lambda part: load_sql(part[1], *other_folders), text
            )
    raise KeyError(f"there is no SQL named {name!r}")
