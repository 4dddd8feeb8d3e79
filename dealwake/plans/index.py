"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from dealwake.plans import (
    analytics,
    archive,
    history,
    loading,
    monitoring,
    predictions,
    quality,
    reconciliation,
    replication,
    revenue,
    star,
)

_PIPELINE_MODULES = (loading, replication, archive, reconciliation, star, revenue)
_ANALYSIS_MODULES = (quality, history, monitoring, analytics, predictions)


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules by name, in pipeline order."""
    return {
        name: member
        for module in (*_PIPELINE_MODULES, *_ANALYSIS_MODULES)
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
