"""Build one loan row from its latest origination and disbursement, and date it.

Both inputs are unique on ``LoanID`` after deduplication, so the join is
one-to-one and reuses the hash partitioning the deduplication produced.
Dates become calendar keys through a broadcast lookup of the (bounded)
calendar; a loan whose origination date the calendar lacks is dropped, while
a disbursement or maturity date outside the calendar only leaves its key NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark import schemas as S
from lendspark.operators.calendar import keep_dated, lookup_date_key

ATTACHED_COLUMNS = ["LoanID", "CustomerID", "ApplicationDate", "ApprovalDate", "ApprovedAmount",
                    "InterestRate", "LoanTermMonths", "LoanType", "Channel", "Status",
                    "DisbursementDate", "DisbursedAmount"]

LOAN_KEY_COLUMNS = ["LoanID", "CustomerID", "OriginationDateKey", "DisbursementDateKey",
                    "MaturityDateKey", "ApprovedAmount", "DisbursedAmount", "InterestRate",
                    "LoanTermMonths", "LoanType", "Channel", "Status"]


def attach_disbursement(originations: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Each deduplicated origination with its latest disbursement's date and amount.

    Disbursements of unknown loans are lost; the disbursement's CustomerID and
    method are not used; origination status is not filtered.
    """
    disb = disbursements.select("LoanID", "DisbursementDate", "DisbursedAmount")
    orig = originations.withColumnRenamed("LoanAmount", "ApprovedAmount")
    return orig.join(disb, "LoanID", "left").select(*ATTACHED_COLUMNS)


def with_loan_dates(loans: DataFrame) -> DataFrame:
    """Add OriginationDate (approval, else application) and MaturityDate (plus the term).

    ``add_months`` clamps to the last day of a shorter month
    (2024-01-31 plus one month is 2024-02-29).
    """
    origination = F.coalesce(F.col("ApprovalDate"), F.col("ApplicationDate"))
    maturity = F.when(origination.isNotNull() & F.col("LoanTermMonths").isNotNull(),
                      F.add_months(origination, F.col("LoanTermMonths")))
    return loans.withColumn("OriginationDate", origination).withColumn("MaturityDate", maturity.cast("date"))


def derive_loan_dates(loans: DataFrame) -> DataFrame:
    return with_loan_dates(loans).select("LoanID", "OriginationDate", "MaturityDate")


def loan_date_keys(loans: DataFrame, dim_date: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Loans whose origination date the calendar holds, with their three date keys and the columns ``keep``."""
    dated = with_loan_dates(loans)
    dated = lookup_date_key(dated, dim_date, "OriginationDate", "OriginationDateKey")
    dated = keep_dated(dated, "OriginationDateKey")
    dated = lookup_date_key(dated, dim_date, "DisbursementDate", "DisbursementDateKey")
    dated = lookup_date_key(dated, dim_date, "MaturityDate", "MaturityDateKey")
    return dated.select(*LOAN_KEY_COLUMNS, *keep)


def dated_payments(payments: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Deduplicated payments whose day the calendar holds, with PaymentDateKey."""
    return keep_dated(lookup_date_key(payments, dim_date, "PaymentDate", "PaymentDateKey"), "PaymentDateKey")


def pending_loans_disbursed(loans: DataFrame) -> DataFrame:
    """Loans not exactly 'Approved' that carry a disbursement and so get a derived status."""
    return (loans.where(~F.col("Status").eqNullSafe(F.lit("Approved"))
                        & (F.col("DisbursedAmount").isNotNull() | F.col("DisbursementDate").isNotNull()))
            .select("LoanID", "Status", "ApprovalDate", "DisbursementDate", "DisbursedAmount"))


def records_outside_calendar(loans: DataFrame, payments: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Loans and payments that the calendar drops or leaves without a date key."""
    days = F.broadcast(dim_date.select(F.col("Date").alias("_day")))

    def outside(df: DataFrame, date_col: str) -> DataFrame:
        return df.join(days, df[date_col] == days["_day"], "left_anti")

    dated = with_loan_dates(loans)
    dropped = outside(dated, "OriginationDate").select(
        F.lit("loan_dropped").alias("kind"), "LoanID", "CustomerID",
        F.col("OriginationDate").alias("RecordDate"), F.lit(None).cast(S.MONEY).alias("PaymentAmount"))
    kept = dated.join(days, dated["OriginationDate"] == days["_day"], "left_semi")
    disb = outside(kept.where(F.col("DisbursementDate").isNotNull()), "DisbursementDate").select(
        F.lit("disbursement_key_null").alias("kind"), "LoanID", "CustomerID",
        F.col("DisbursementDate").alias("RecordDate"), F.lit(None).cast(S.MONEY).alias("PaymentAmount"))
    mat = outside(kept.where(F.col("MaturityDate").isNotNull()), "MaturityDate").select(
        F.lit("maturity_key_null").alias("kind"), "LoanID", "CustomerID",
        F.col("MaturityDate").alias("RecordDate"), F.lit(None).cast(S.MONEY).alias("PaymentAmount"))
    pay = outside(payments, "PaymentDate").select(
        F.lit("payment_dropped").alias("kind"), "LoanID", "CustomerID",
        F.col("PaymentDate").alias("RecordDate"), F.col("PaymentAmount").cast(S.MONEY))
    return dropped.unionByName(disb).unionByName(mat).unionByName(pay)
