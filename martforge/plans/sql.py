"""Reference SQL for the jobs, kept as ``.sql`` files beside their code.

Each file states a query's result in plain SQL over the input tables; the
tests run it on DuckDB and compare with the Spark plan.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = (_HERE, _HERE.parent / "streaming")


def _file(name: str) -> Path:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    raise FileNotFoundError(f"no reference SQL named {name}")


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` in this package.

    A line ``-- include: other`` is replaced by the text of ``other.sql``, so
    queries over the same derived inputs share one definition of them.
    """
    lines = []
    for line in _file(name).read_text().splitlines():
        if line.startswith("-- include: "):
            lines.append(reference_sql(line.removeprefix("-- include: ").strip()))
        else:
            lines.append(line)
    return "\n".join(lines)


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql")
                  if not p.stem.startswith("common_"))
