"""Exact money arithmetic. Amounts stay decimal; only ratios become floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"

# SQL expressions over fact table columns. A null refund flag means "not a refund".
IS_REFUND = "is_refund IS TRUE"
IS_PURCHASE = "amount > 0 AND is_refund IS NOT TRUE"
REFUNDED_AMOUNT = "CASE WHEN is_refund THEN amount ELSE 0 END"


def signed_amount(amount: Column, is_refund: Column) -> Column:
    """Make refund amounts negative regardless of their input sign. Other amounts are unchanged."""
    return F.when(is_refund, -F.abs(amount)).otherwise(amount)


def total(amount: Column | str) -> Column:
    """Sum amounts or subtotals and cast to `TOTAL`, returning null if there are no values."""
    return F.sum(amount).cast(TOTAL)


def coalesce_zero(amount: Column) -> Column:
    """Replace a null amount with zero and cast to `TOTAL`."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null if the denominator is zero or either operand is null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def relative_change(current: Column, previous: Column) -> Column:
    """Compute (current - previous) / previous, treating a null current value as zero."""
    return safe_divide(coalesce_zero(current) - previous, previous)
