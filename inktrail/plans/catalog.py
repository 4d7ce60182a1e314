"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from inktrail.plans import (
    analyses,
    audits,
    dashboard,
    ingest,
    predictions,
    streams,
    syncs,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in (syncs, ingest, dashboard, audits, analyses, streams, predictions)
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
