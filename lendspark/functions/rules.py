"""The loan status rules as column expressions.

Inputs are the loan's stored columns and its repayment totals. ``D`` is the
disbursed amount and ``P`` the principal paid (0 when unknown). A loan is
troubled when it has at least ``missed`` missed payments or at least ``late``
late payments over its whole history. Every rule reads the row as it was
before the refresh.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendspark.schemas import MONEY


def principal_paid(total_principal: Column) -> Column:
    return F.coalesce(total_principal, F.lit(0))


def troubled(late_count: Column, missed_count: Column, missed: int = 1, late: int = 2) -> Column:
    return (F.coalesce(missed_count, F.lit(0)) >= missed) | (F.coalesce(late_count, F.lit(0)) >= late)


def still_owing(disbursed: Column, paid: Column) -> Column:
    """Disbursed and not yet repaid in full."""
    return disbursed.isNotNull() & ((disbursed - paid) > 0)


def total_paid(total_paid_amount: Column) -> Column:
    """Sum of payments, 0.00 when the loan has none."""
    return F.coalesce(total_paid_amount, F.lit(0)).cast(MONEY)


def outstanding_principal(disbursed: Column, paid: Column, stored: Column) -> Column:
    """Stored value when undisbursed, else the larger of D - P and 0."""
    return (F.when(disbursed.isNull(), stored)
            .when(disbursed - paid < 0, F.lit(0))
            .otherwise(disbursed - paid)).cast(MONEY)


def loan_status(disbursed: Column, paid: Column, is_troubled: Column, stored: Column) -> Column:
    """First match wins: keep, Closed, Delinquent, Active."""
    return (F.when(disbursed.isNull(), stored)
            .when((paid >= disbursed) & (paid > 0), F.lit("Closed"))
            .when(is_troubled & still_owing(disbursed, paid), F.lit("Delinquent"))
            .otherwise(F.lit("Active")))


def default_flag(disbursed: Column, paid: Column, is_troubled: Column) -> Column:
    """1 when troubled and still owing, else 0; never NULL."""
    return F.when(is_troubled & still_owing(disbursed, paid), F.lit(1)).otherwise(F.lit(0)).cast("int")
