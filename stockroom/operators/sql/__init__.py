"""Reference SQL for DuckDB, one file per query, named for what it computes.

Each file states, over the warehouse tables registered as views under their
own names, what the query of the same name returns. Tests compare the Spark
jobs with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    found = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            found[entry.name[: -len(".sql")]] = entry.read_text()
    return found
