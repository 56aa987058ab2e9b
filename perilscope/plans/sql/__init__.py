"""DuckDB SQL stating what each job returns, over the input tables as views of their names.

Each ``<job>.sql`` file is an independent formulation of the job of the same name
(for example the rollup as three aggregates joined onto a key spine), used to check
the Spark jobs.  Clock columns hold DuckDB's ``now()`` and are not comparable.  Steps that
several jobs share, such as the cleaned storm events, stand once in ``_steps.sql``.
"""

from __future__ import annotations

from importlib import resources


CONTINUES = "-- continues _steps.sql\n"


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def with_steps(query: str) -> str:
    """``query``, after the shared steps if its first line asks for them."""
    return f"{_text('_steps')}FROM (\n{query}\n)" if query.startswith(CONTINUES) else query


def duckdb_sql(name: str) -> str:
    """The whole query of ``<name>.sql``."""
    return with_steps(_text(name))


def available() -> list[str]:
    names = (p.name for p in resources.files(__name__).iterdir())
    return sorted(n[:-4] for n in names if n.endswith(".sql") and not n.startswith("_"))
