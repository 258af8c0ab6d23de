"""Query registry. Each query is a function that takes a Spark session and a directory of input tables.

A query that runs a job writes that job's tables to a new directory under ``spark.checkpoint.dir``; call the job
in :mod:`ratecast.plans` or :mod:`ratecast.streaming` directly to choose the directory and settings.

If a query ``name`` can be expressed in plain SQL, it is followed by a ``NAME_SQL`` constant. This reference SQL
targets DuckDB and favors clarity over performance. The tests compare the query's result against it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratecast.queries import (
    datasets,
    diagnostics,
    effects,
    exploration,
    loading,
    scoring,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loading,
    datasets,
    exploration,
    effects,
    scoring,
    diagnostics,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
