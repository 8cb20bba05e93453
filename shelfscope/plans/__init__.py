"""Jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import importlib
from collections.abc import Callable

JOB_MODULES = (
    "shelfscope.plans.eligibility_jobs",
    "shelfscope.plans.inventory_jobs",
    "shelfscope.plans.pricing_jobs",
    "shelfscope.plans.market_jobs",
    "shelfscope.plans.market_history_jobs",
    "shelfscope.plans.quality_jobs",
    "shelfscope.plans.sketch_jobs",
    "shelfscope.plans.operator_jobs",
    "shelfscope.plans.output_jobs",
    "shelfscope.streaming.jobs",
)


def find_job(name: str) -> Callable:
    """The job function called ``name`` in one of the job modules."""
    for module_name in JOB_MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError:
            continue
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise KeyError(name)
