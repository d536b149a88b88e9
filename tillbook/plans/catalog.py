"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import (
    audit,
    feed,
    finance,
    inventory,
    models,
    reports,
    streaming,
    sync,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name and ordered by module."""
    return {
        name: member
        for module in (
            reports,
            feed,
            sync,
            streaming,
            finance,
            audit,
            inventory,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
