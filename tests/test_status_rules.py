"""Loan status rules: every branch of the refresh, on loans loaded for the first time."""

import pytest
from pyspark.sql import functions as F

from lendspark import schemas as S
from lendspark.plans.status import initial_metrics, refresh_loan_status, repayment_totals
from helpers import money


def loan(spark, disbursed, status="Approved"):
    row = (1, "L1", 7, 20240101, None, None, money(1000), money(disbursed), None, 12, "Personal", "Online",
           status, None, None, None)
    return initial_metrics(spark.createDataFrame([row], S.FACT_LOAN))


def payments(spark, rows):
    data = [(i + 1, "L1", 7, 20240201 + i, money(p), money(p), money(0), money(0), st)
            for i, (p, st) in enumerate(rows)]
    return spark.createDataFrame(data, S.FACT_REPAYMENT)


CASES = [
    # disbursed, payments (principal, status), outstanding, status, flag
    (1000, [], 1000, "Active", 0),
    (1000, [(100, "Late")], 900, "Active", 0),
    (1000, [(100, "Late"), (100, "Late")], 800, "Delinquent", 1),
    (1000, [(0, "Missed")], 1000, "Delinquent", 1),
    (1000, [(None, "OnTime")], 1000, "Active", 0),
    (1000, [(1000, "OnTime")], 0, "Closed", 0),
    (1000, [(0, "Missed"), (1200, "OnTime")], 0, "Closed", 0),
    (0, [(0, "Missed")], 0, "Active", 0),
    (0, [(10, "OnTime")], 0, "Closed", 0),
    (None, [(0, "Missed")], None, "Approved", 0),
]


@pytest.mark.parametrize("disbursed,rows,outstanding,status,flag", CASES)
def test_status_branch(spark, disbursed, rows, outstanding, status, flag):
    out = refresh_loan_status(loan(spark, disbursed), payments(spark, rows)).first()
    assert out["OutstandingPrincipal"] == money(outstanding)
    assert out["Status"] == status
    assert out["DefaultFlag"] == flag


def test_on_time_payments_do_not_cure_before_payoff(spark):
    out = refresh_loan_status(loan(spark, 1000), payments(spark, [(0, "Missed"), (300, "OnTime"),
                                                                   (300, "OnTime")])).first()
    assert (out["Status"], out["DefaultFlag"], out["OutstandingPrincipal"]) == ("Delinquent", 1, money(400))


def test_missed_amounts_count_as_paid(spark):
    out = refresh_loan_status(loan(spark, 1000), payments(spark, [(50, "Missed")])).first()
    assert out["TotalPaidAmount"] == money(50)


def test_status_text_is_exact_unless_lenient(spark):
    rows = [(100, "late "), (100, "LATE")]
    exact = refresh_loan_status(loan(spark, 1000), payments(spark, rows)).first()
    lenient = refresh_loan_status(loan(spark, 1000), payments(spark, rows), lenient=True).first()
    assert exact["Status"] == "Active"
    assert lenient["Status"] == "Delinquent"
    # Leading blanks or other words never match.
    other = refresh_loan_status(loan(spark, 1000), payments(spark, [(1, " Late"), (1, "Late fee")]),
                                lenient=True).first()
    assert other["Status"] == "Active"


def test_refresh_is_idempotent_and_ignores_unknown_loans(spark):
    pays = payments(spark, [(100, "Late"), (100, "Late")]).unionByName(
        payments(spark, [(999, "Missed")]).withColumn("LoanID", F.lit("UNKNOWN")))
    once = refresh_loan_status(loan(spark, 1000), pays)
    twice = refresh_loan_status(once, pays)
    assert once.collect() == twice.collect()
    assert once.first()["TotalPaidAmount"] == money(200)


def test_repayment_totals_keep_all_null_sums_null(spark):
    t = repayment_totals(payments(spark, [(None, "OnTime")])).first()
    assert t["TotalPaidAmount"] is None and t["LateCount"] == 0 and t["MissedCount"] == 0
