"""Job discovery for the command-line interface."""

import inspect
from collections.abc import Callable

from reelrank.plans import (
    builds,
    catalog,
    ingest,
    lookups,
    monitoring,
    neighbours,
    profiling,
    quality,
    ratings,
    scoring,
    training,
    upkeep,
)

JOB_MODULES = (
    *(ingest, catalog, ratings, profiling),
    *(builds, training, scoring, neighbours),
    *(upkeep, lookups, quality, monitoring),
)


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
