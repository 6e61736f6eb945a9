"""Population reports on patient geography, interpreter demand and churn equity."""

from visitloom.plans.population.equity import churn_equity_report, interpreter_demand
from visitloom.plans.population.geography import (
    catchment_by_radius,
    center_service_area,
    county_patient_summary,
    zip_market_penetration,
)

__all__ = [
    "catchment_by_radius",
    "center_service_area",
    "churn_equity_report",
    "county_patient_summary",
    "interpreter_demand",
    "zip_market_penetration",
]
