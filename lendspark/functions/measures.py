"""Portfolio measures as aggregate expressions.

Amounts sum the loan fact's money columns with NULLs skipped and report 0.00
when nothing is summed; counts are 64-bit; ratios are doubles rounded to six
places and NULL on a zero denominator. These are plain aggregate functions, so
Spark computes them as a partial aggregate before the shuffle and a final one
after it: a hot group costs one partial row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendspark.schemas import SUM_MONEY

LOAN_AMOUNTS = {
    "approved": "ApprovedAmount",
    "disbursed": "DisbursedAmount",
    "repaid": "TotalPaidAmount",
    "outstanding": "OutstandingPrincipal",
}

PAYMENT_AMOUNTS = {
    "amount": "PaymentAmount",
    "principal": "PrincipalComponent",
    "interest": "InterestComponent",
    "late_fee": "LateFee",
}


def money_sum(column: str | Column) -> Column:
    """NULL-skipping sum of a money column, 0.00 when nothing is summed."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.sum(col), F.lit(0)).cast(SUM_MONEY)


def row_count() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def flag_sum(column: str) -> Column:
    """Sum of a 0/1 flag, NULL counted as 0."""
    return F.coalesce(F.sum(F.coalesce(F.col(column), F.lit(0))), F.lit(0)).cast("bigint")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double rounded to 6 places; NULL on 0."""
    return F.round(F.try_divide(numerator.cast("double"),
                                F.when(denominator != 0, denominator.cast("double"))), 6)


def loan_measures(amounts: bool = True) -> list[Column]:
    """loan_count, the four amounts and default_count, aggregated."""
    cols = [row_count().alias("loan_count")]
    if amounts:
        cols += [money_sum(src).alias(name) for name, src in LOAN_AMOUNTS.items()]
    cols.append(flag_sum("DefaultFlag").alias("default_count"))
    return cols


def loan_ratios() -> list[Column]:
    """default_rate and collection_ratio over already aggregated measures."""
    return [ratio(F.col("default_count"), F.col("loan_count")).alias("default_rate"),
            ratio(F.col("repaid"), F.col("disbursed")).alias("collection_ratio")]


MEASURE_COLUMNS = ["loan_count", "approved", "disbursed", "repaid", "outstanding",
                   "default_count", "default_rate", "collection_ratio"]
