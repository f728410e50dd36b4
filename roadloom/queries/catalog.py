"""Registry of the built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roadloom.queries import (
    ingest,
    network,
    predictions,
    routing,
    streams,
    structure,
    topology,
    updates,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in (
            ingest,
            topology,
            updates,
            network,
            streams,
            routing,
            structure,
            predictions,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
