"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``NAME.sql`` file computes the result of the query ``NAME`` directly from
the input tables, registered as views under their table names.  The SQL
shares no code with the Spark jobs; tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_queries() -> dict[str, str]:
    return {name: load(name) for name in names()}
