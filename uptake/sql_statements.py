"""DuckDB statements that state directly what each report returns.

Each report with an exact result has a ``<report>.sql`` file in the ``sql``
folder of the package holding its code.  The statements read the input
tables as views named after them (``feature_events``, ``app_users``,
``product_events``, ``product_users``, ``feature_catalog``) and use the
plain textbook formulation (distinct counts, self-joins, windows over whole
groups), so comparing them with the Spark plans also checks the rewrites
those plans make for scale.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("uptake.sources", "uptake.operators", "uptake.plans", "uptake.streaming")


def load_all() -> dict[str, str]:
    """``{report name: SQL text}`` for every report with a statement."""
    out: dict[str, str] = {}
    for package in PACKAGES:
        folder = resources.files(package).joinpath("sql")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    return out


def load(name: str) -> str:
    """The statement of one report."""
    return load_all()[name]
