"""Predictive models. Backtests return predictions with actual outcomes from a holdout period."""

from visitloom.plans.prediction.forecast import visit_volume_forecast
from visitloom.plans.prediction.referrals import next_specialty_prediction
from visitloom.plans.prediction.risks import (
    churn_risk_model,
    current_churn_risk,
    no_show_risk_model,
    upcoming_no_show_risk,
)
from visitloom.plans.prediction.segments import patient_segments

__all__ = [
    "churn_risk_model",
    "current_churn_risk",
    "next_specialty_prediction",
    "no_show_risk_model",
    "patient_segments",
    "upcoming_no_show_risk",
    "visit_volume_forecast",
]
