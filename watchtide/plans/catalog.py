"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from watchtide.plans import (
    audits,
    estimates,
    predictions,
    reports,
    rollups,
    storage,
    streams,
    users,
    videos,
)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the plan modules by name, in definition order."""
    return {
        name: member
        for module in (
            reports,
            storage,
            rollups,
            streams,
            audits,
            users,
            videos,
            estimates,
            predictions,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
