"""Registry of jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from visitloom import streaming
from visitloom.plans import (
    estimates,
    identity,
    maintenance,
    networks,
    population,
    prediction,
    profile,
    quality,
    retention,
    steps,
    utilization,
)
from visitloom.plans.profile.view import deploy_views, publish_profile

PACKAGES = (
    profile,
    quality,
    maintenance,
    retention,
    utilization,
    population,
    identity,
    networks,
    estimates,
    prediction,
    streaming,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}

# The CLI also exposes the jobs whose views depend on the current time.
COMMANDS = {"deploy_views": deploy_views, "publish_profile": publish_profile, **JOBS}
