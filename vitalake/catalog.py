"""All ready-made jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from vitalake import refresh
from vitalake.analytics import jobs as analytics_jobs
from vitalake.learning import jobs as learning_jobs
from vitalake.loading import jobs as loading_jobs
from vitalake.plans import jobs as model_jobs
from vitalake.quality import jobs as quality_jobs
from vitalake.streaming import jobs as streaming_jobs

_JOB_MODULES = (
    loading_jobs,
    model_jobs,
    refresh,
    quality_jobs,
    analytics_jobs,
    learning_jobs,
    streaming_jobs,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the job modules that take a session and a ``data_dir``."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and "data_dir" in inspect.signature(job).parameters
    }
