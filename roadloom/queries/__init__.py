"""Built-in queries over a folder of input tables.

Each public function takes ``(spark, data_dir)`` and returns a flat DataFrame. Queries that write
tables also take an ``output`` folder; if it is omitted, they publish to the shared scratch space,
which exists for the lifetime of the application.
"""

from __future__ import annotations

import re
from importlib import resources


def equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of a query, written against views named after the input tables.

    Each ``-- include <part>`` line is expanded to the corresponding shared definitions in ``sql/parts``.
    """
    sql = (resources.files(__name__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"(?m)^-- include (\w+)",
        lambda match: equivalent_sql(f"parts/{match[1]}").rstrip(),
        sql,
    )
