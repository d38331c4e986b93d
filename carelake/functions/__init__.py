"""Column-level rules: parsing raw text and normalising values."""

from carelake.functions.parse import (
    age_group,
    amount_band,
    exact_money_sum,
    money,
    normalize_name,
    normalize_status,
    parse_amount,
    parse_date,
    parse_int,
    risk_tier,
)

__all__ = [
    "age_group",
    "amount_band",
    "exact_money_sum",
    "money",
    "normalize_name",
    "normalize_status",
    "parse_amount",
    "parse_date",
    "parse_int",
    "risk_tier",
]
