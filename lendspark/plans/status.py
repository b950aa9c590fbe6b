"""Loan balances, status and default flag, recomputed from the payment history.

Payments are reduced to one row per loan before they meet the loans, so the
join is one-to-one and the aggregate runs as a partial aggregate per task
followed by a final one: a loan (or customer) with many payments never
concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark import schemas as S
from lendspark.functions import rules

TOTAL_COLUMNS = ["TotalPaidAmount", "TotalPrincipalPaid", "TotalInterestPaid", "TotalLateFee",
                 "LateCount", "MissedCount"]


def _is_status(col: Column, value: str, lenient: bool) -> Column:
    if lenient:
        # Ignore case and trailing blanks, as a case-insensitive,
        # right-trimming database collation compares text.
        return F.collate(col, "UTF8_LCASE_RTRIM") == F.lit(value)
    return col == F.lit(value)


def repayment_totals(payments: DataFrame, lenient: bool = False) -> DataFrame:
    """Per LoanID: sums of amount, principal, interest and fee; late and missed counts.

    Sums skip NULLs (all-NULL gives NULL); amounts on Missed rows count;
    statuses compare exactly unless ``lenient``.
    """
    return payments.groupBy("LoanID").agg(
        F.sum("PaymentAmount").cast(S.SUM_MONEY).alias("TotalPaidAmount"),
        F.sum("PrincipalComponent").cast(S.SUM_MONEY).alias("TotalPrincipalPaid"),
        F.sum("InterestComponent").cast(S.SUM_MONEY).alias("TotalInterestPaid"),
        F.sum("LateFee").cast(S.SUM_MONEY).alias("TotalLateFee"),
        F.count_if(_is_status(F.col("PaymentStatus"), "Late", lenient)).cast("bigint").alias("LateCount"),
        F.count_if(_is_status(F.col("PaymentStatus"), "Missed", lenient)).cast("bigint").alias("MissedCount"),
    )


def apply_status_rules(loans: DataFrame, totals: DataFrame, missed: int = 1, late: int = 2) -> DataFrame:
    """Every loan with TotalPaidAmount, OutstandingPrincipal, Status and DefaultFlag recomputed.

    ``totals`` holds one row per LoanID (``repayment_totals``; interest and fees may be missing); loans without
    payments are refreshed too, and totals of unknown loans affect nothing.
    """
    t = totals.select("LoanID", *[F.col(c).alias("_t_" + c) for c in TOTAL_COLUMNS if c in totals.columns])
    joined = loans.join(t, "LoanID", "left")
    disbursed = F.col("DisbursedAmount")
    paid = rules.principal_paid(F.col("_t_TotalPrincipalPaid"))
    trouble = rules.troubled(F.col("_t_LateCount"), F.col("_t_MissedCount"), missed, late)
    refreshed = joined.withColumns({
        "TotalPaidAmount": rules.total_paid(F.col("_t_TotalPaidAmount")),
        "OutstandingPrincipal": rules.outstanding_principal(disbursed, paid, F.col("OutstandingPrincipal")),
        "Status": rules.loan_status(disbursed, paid, trouble, F.col("Status")),
        "DefaultFlag": rules.default_flag(disbursed, paid, trouble),
    })
    return refreshed.select(*loans.columns)


def refresh_loan_status(fact_loan: DataFrame, fact_repayment: DataFrame, lenient: bool = False) -> DataFrame:
    """The loan fact with its four metric columns recomputed from all payments."""
    return apply_status_rules(fact_loan, repayment_totals(fact_repayment, lenient))


def initial_metrics(loans: DataFrame) -> DataFrame:
    """Metrics a newly loaded loan starts with: nothing paid, owing what was disbursed."""
    return loans.withColumns({
        "TotalPaidAmount": F.lit(0).cast(S.MONEY),
        "OutstandingPrincipal": F.col("DisbursedAmount").cast(S.MONEY),
        "DefaultFlag": F.lit(0).cast("int"),
    })


FIRST_LOAD_COLUMNS = ["LoanID", "CustomerID", "OriginationDateKey", "DisbursementDateKey",
                      "MaturityDateKey", "ApprovedAmount", "DisbursedAmount", "LoanType", "Channel",
                      "Status", "TotalPaidAmount", "OutstandingPrincipal", "DefaultFlag"]


def first_load_loan_status(dated_loans: DataFrame, dated_payments: DataFrame, lenient: bool = False) -> DataFrame:
    """A first load into an empty warehouse: each dated loan refreshed from its dated payments."""
    loans = initial_metrics(dated_loans)
    return refresh_loan_status(loans, dated_payments, lenient).select(*FIRST_LOAD_COLUMNS)


def status_transitions(fact_loan: DataFrame, fact_repayment: DataFrame) -> DataFrame:
    """Loans per (stored status, refreshed status), with the change in default flags.

    The stored values ride along through the refresh, so no self-join is needed.
    """
    loans = fact_loan.withColumns({
        "PreviousStatus": F.col("Status"),
        "_old_flag": F.coalesce(F.col("DefaultFlag"), F.lit(0)),
    })
    refreshed = refresh_loan_status(loans, fact_repayment)
    return refreshed.groupBy("PreviousStatus", F.col("Status").alias("NewStatus")).agg(
        F.count(F.lit(1)).cast("bigint").alias("loan_count"),
        F.coalesce(F.sum(F.col("DefaultFlag") - F.col("_old_flag")), F.lit(0)).cast("bigint").alias("default_change"))
