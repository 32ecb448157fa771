"""Every job by its report name, for command-line runs and tests."""

from __future__ import annotations

from fleetlens.plans import (call_jobs, config_jobs, cost_jobs, ingest_jobs, reliability_jobs,
                             reports, values_jobs)

JOBS = {
    name: getattr(module, name)
    for module in (cost_jobs, call_jobs, reliability_jobs, config_jobs, values_jobs,
                   ingest_jobs, reports)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
}
