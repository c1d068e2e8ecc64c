"""Registry of all jobs by name, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from kitline.plans.bills import material_plan, requirements, structure
from kitline.plans.demand import backlog, components, monthly, shortage, trends
from kitline.plans.erp import audit, changes, refresh, snapshot, spellings
from kitline.plans.forecast import (
    budget,
    checks,
    publishing,
    schedule,
    weekly,
    weekly_series,
)
from kitline.plans.forecast import monthly as monthly_forecast
from kitline.plans.models import (
    completion_model,
    demand_features,
    demand_model,
    drift,
    duration_model,
)
from kitline.plans.quality import durations, exports, floor, ingest, runs
from kitline.plans.supply import (
    netting,
    ordering,
    parameters,
    prices,
    purchasing,
    stock,
    suppliers,
)
from kitline.streaming import quality as quality_streams
from kitline.streaming import supply as supply_streams

Job = Callable[..., DataFrame | None]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


JOBS_BY_SUBJECT = {
    "Demand": _discover_jobs(shortage, monthly, trends, components, backlog),
    "Supply": _discover_jobs(
        netting, purchasing, parameters, ordering, stock, suppliers, prices
    ),
    "Bills of materials": _discover_jobs(structure, requirements, material_plan),
    "Forecasts": _discover_jobs(
        weekly_series, weekly, publishing, checks, monthly_forecast, budget, schedule
    ),
    "Models": _discover_jobs(
        demand_features, demand_model, drift, duration_model, completion_model
    ),
    "Test floor": _discover_jobs(ingest, runs, durations, floor, exports),
    "Planning data": _discover_jobs(snapshot, audit, spellings, changes, refresh),
    "Streams": _discover_jobs(quality_streams, supply_streams),
}

JOBS = {name: job for jobs in JOBS_BY_SUBJECT.values() for name, job in jobs.items()}
