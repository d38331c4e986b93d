"""Business thresholds of the claims job, gathered in one immutable object."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Rules:
    """Validation and scoring thresholds.

    The defaults are the rules the published datasets are defined with:
    ages 0..120 inclusive, claim amounts strictly between 0 and 1,000,000,
    risk tiers above 10,000 and 50,000, age bands at 18 and 65, 500 of
    lifetime value per procedure and a complexity divisor of 1,000.
    """

    min_age: int = 0
    max_age: int = 120
    min_amount: float = 0.0
    max_amount: float = 1_000_000.0
    medium_risk_above: float = 10_000.0
    high_risk_above: float = 50_000.0
    adult_from_age: int = 18
    senior_from_age: int = 65
    value_per_procedure: float = 500.0
    complexity_divisor: float = 1_000.0
    quality_score: float = 100.0


DEFAULT_RULES = Rules()

# Reporting date the example datasets are defined with; a live run passes its own.
REPORT_DATE = date(2025, 7, 1)
