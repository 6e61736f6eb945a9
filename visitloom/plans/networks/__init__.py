"""Provider network analysis based on shared patients."""

from visitloom.plans.networks.providers import (
    approx_similar_provider_panels,
    provider_care_teams,
    provider_flow_rank,
)

__all__ = [
    "approx_similar_provider_panels",
    "provider_care_teams",
    "provider_flow_rank",
]
