"""Job registry used by the CLI and schedulers to look up jobs by name."""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans.audit",
    "plans.quality",
    "plans.exports",
    "plans.history",
    "plans.rule_studies",
    "plans.abuse",
    "plans.rewards",
    "plans.metrics",
    "plans.network",
    "plans.sketches",
    "plans.learning",
    "plans.steps",
    "streaming",
)


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return the jobs exported by a package in :data:`JOB_PACKAGES`, keyed by name."""
    module = import_module(f"vouchlens.{package}")
    return {name: getattr(module, name) for name in module.__all__}


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for package in JOB_PACKAGES
        for name, job in get_package_jobs(package).items()
    }
