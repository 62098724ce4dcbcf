"""Registry of all jobs and reports by name. Each takes a SparkSession and a dataset directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt.plans.dashboard import queries as dashboard
from forecourt.plans.loading import queries as loading
from forecourt.plans.market import queries as market
from forecourt.plans.models import queries as models
from forecourt.plans.production import queries as production
from forecourt.plans.quality import queries as quality
from forecourt.plans.runs import queries as runs
from forecourt.plans.scrape import queries as scrape
from forecourt.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        scrape,
        loading,
        production,
        runs,
        dashboard,
        quality,
        market,
        models,
        streaming,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
