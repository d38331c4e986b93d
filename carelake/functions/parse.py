"""Parsing and normalisation rules for raw feed text.

Every rule is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python on the executors.

``F.trim`` removes U+0020 only, which is the trimming the feeds are defined
with: tabs and other whitespace are data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.rules import DEFAULT_RULES, Rules

# Accepted text shapes after trimming spaces.
INT_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Money is summed exactly as a decimal and only then turned into a double, so
# totals do not depend on row order. Clean amounts are below 1e6, so 18 digits
# with 6 decimals hold them without loss; raw text may be wider.
MONEY = "decimal(18,6)"
WIDE_MONEY = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Text trimmed of spaces read as an optional minus and digits; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def parse_amount(c: Column | str) -> Column:
    """Plain decimal text (optional minus, digits, optional fraction) as DOUBLE; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def money(c: Column | str, wide: bool = False) -> Column:
    """Exact decimal form of a plain decimal text, or of a parsed DOUBLE amount."""
    col = _col(c)
    return col.try_cast(WIDE_MONEY if wide else MONEY)


def parse_money_text(c: Column | str) -> Column:
    """Exact decimal of raw amount text, NULL where :func:`parse_amount` is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(WIDE_MONEY))


def exact_money_sum(c: Column | str) -> Column:
    """Sum of a DOUBLE amount column computed exactly, returned as DOUBLE."""
    return F.sum(money(c)).cast("double")


def parse_date(c: Column | str) -> Column:
    """Text trimmed of spaces in the form yyyy-MM-dd naming a real day; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def normalize_name(c: Column | str) -> Column:
    """Trim spaces, then capitalise each space-separated word and lower-case the rest."""
    return F.initcap(F.trim(_col(c)))


def normalize_status(c: Column | str) -> Column:
    """Trim spaces and upper-case; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def risk_tier(total_amount: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """HIGH above the high threshold, MEDIUM above the medium one, else LOW."""
    a = _col(total_amount)
    return (
        F.when(a > F.lit(rules.high_risk_above), F.lit("HIGH"))
        .when(a > F.lit(rules.medium_risk_above), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def age_group(age: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """PEDIATRIC under the adult age, ADULT under the senior age, else SENIOR."""
    a = _col(age)
    return (
        F.when(a < F.lit(rules.adult_from_age), F.lit("PEDIATRIC"))
        .when(a < F.lit(rules.senior_from_age), F.lit("ADULT"))
        .otherwise(F.lit("SENIOR"))
    )


def amount_band(amount: Column | str) -> Column:
    """Order-of-magnitude band of a claim amount."""
    a = _col(amount)
    return (
        F.when(a < 100, F.lit("under_100"))
        .when(a < 1_000, F.lit("100_1k"))
        .when(a < 10_000, F.lit("1k_10k"))
        .when(a < 100_000, F.lit("10k_100k"))
        .otherwise(F.lit("100k_plus"))
    )


def month_label(d: Column | str) -> Column:
    """A date as its ``yyyy-MM`` month; NULL stays NULL."""
    return F.date_format(_col(d), "yyyy-MM")
