"""Exact decimal arithmetic for monetary amounts. Arguments are column names or SQL expressions.

Spark reduces the scale when a result's precision would exceed 38 digits, causing double rounding. Every
formula here stays within 38 digits and rounds once, to four decimal places, with ties away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"
MONEY_TOTAL = "decimal(28,4)"

# Well above the relative error accumulated by a few floating-point operations.
_FLOAT_TOLERANCE = 1e-14


def extended_amount(quantity: str, unit_amount: str) -> Column:
    """Multiply a quantity by a unit price or cost."""
    return F.expr(f"CAST({quantity} * {unit_amount} AS {MONEY})")


def net_amount(quantity: str, unit_price: str, discount: str) -> Column:
    """Compute the line amount after applying a fractional discount."""
    return F.expr(
        f"CAST(CAST({unit_price} * (1 - {discount}) AS decimal(27,10)) * {quantity} AS {MONEY})"
    )


def prorate(amount: str, line_amount: str, total: str) -> Column:
    """Allocate ``amount`` by ``line_amount / total``. Returns 0 if any input is null or ``total`` is 0."""
    return F.expr(f"coalesce({_scale_amount_sql(line_amount, amount, total)}, 0)")


def add_prorated_amounts(line_amount: str, total: str, *amounts: str) -> Column:
    """Return ``line_amount`` plus its unrounded prorated shares of ``amounts``. Nulls in ``amounts`` count as 0."""
    gross = " + ".join([total, *(f"coalesce({amount}, 0)" for amount in amounts)])
    return F.expr(
        f"coalesce({_scale_amount_sql(line_amount, f'CAST({gross} AS decimal(19,4))', total)}, {line_amount})"
    )


def sum_money(amount: str) -> Column:
    """Sum an amount, keeping a fixed decimal type across repeated aggregations. Returns 0 if there are no values."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TOTAL})")


def ratio(numerator: str, denominator: str, otherwise: float | None = None) -> Column:
    """Divide two exact amounts as doubles, or return ``otherwise`` if the denominator is null or not positive."""
    return F.expr(ratio_sql(numerator, denominator, otherwise))


def ratio_sql(numerator: str, denominator: str, otherwise: float | None = None) -> str:
    """Return ``ratio`` as a SQL string, for use in views."""
    fallback = "NULL" if otherwise is None else otherwise
    return f"if({denominator} > 0, double({numerator}) / double({denominator}), {fallback})"


def _scale_amount_sql(amount: str, factor: str, divisor: str) -> str:
    """Build SQL for ``amount * factor / divisor``, rounded exactly to ``MONEY``; null if the divisor is null or 0.

    Decimal division is slow, so it runs only when the floating-point estimate is too close to a rounding
    tie. That path truncates to a multiple of 0.00005 (half the last decimal place), enough to round correctly.
    """
    estimate = (
        f"try_divide(double({amount}) * double({factor}) * 10000, double({divisor}))"
    )
    is_near_tie = f"rint({estimate} * {1 - _FLOAT_TOLERANCE}D) != rint({estimate} * {1 + _FLOAT_TOLERANCE}D)"
    exact = (
        f"CAST((({amount} * {factor}) div ({divisor} * 0.00005)) * 0.00005 AS {MONEY})"
    )
    return f"if({is_near_tie}, {exact}, CAST(bigint(rint({estimate})) * 0.0001 AS {MONEY}))"
