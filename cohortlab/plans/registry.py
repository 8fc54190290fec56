"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect

from cohortlab.plans import arrivals, modelling, preparation, quality, ranking
from cohortlab.plans.empty import Query

QUERIES: dict[str, Query] = {
    name: query
    for module in (preparation, ranking, modelling, quality, arrivals)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
