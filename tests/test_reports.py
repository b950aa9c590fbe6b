"""Reports on small built rows, checked against counts worked out by hand."""

import datetime as dt

from lendspark.plans import reports

LOANS = "LoanKey bigint, LoanID string, CustomerID bigint, MaturityDateKey int"
PAYMENTS = "LoanID string, PaymentDateKey int"


def test_payment_cadence_gaps_counts_missing_months_before_maturity(spark):
    loans = spark.createDataFrame([
        (1, "A", 10, 20240731),   # paid Jan, Mar, Jun (Aug is after maturity)
        (2, "B", 11, 20241231),   # paid every month: no gap
        (3, "C", None, None),     # maturity unknown: every payment counts
        (4, "D", 13, 20230101),   # every payment after maturity
        (5, "F", 14, 20250630),   # gap across a year end
    ], LOANS)
    payments = spark.createDataFrame([
        ("A", 20240105), ("A", 20240120), ("A", 20240301), ("A", 20240615), ("A", 20240801),
        ("A", None),
        ("B", 20240110), ("B", 20240210), ("B", 20240310),
        ("C", 20240101), ("C", 20240401),
        ("D", 20240101), ("D", 20240501),
        ("E", 20240101), ("E", 20240601),   # no such loan
        (None, 20240101),
        ("F", 20241101), ("F", 20250201), ("F", 20250301),
    ], PAYMENTS)
    rows = {r["LoanID"]: r.asDict() for r in reports.payment_cadence_gaps(loans, payments).collect()}
    assert set(rows) == {"A", "C", "F"}
    a = rows["A"]
    assert (a["first_payment_month"], a["last_payment_month"]) == (dt.date(2024, 1, 1), dt.date(2024, 6, 1))
    assert (a["months_paid"], a["missing_months"], a["gap_count"], a["longest_gap"]) == (3, 3, 2, 2)
    c = rows["C"]
    assert (c["CustomerID"], c["months_paid"], c["missing_months"], c["gap_count"], c["longest_gap"]) == (
        None, 2, 2, 1, 2)
    f = rows["F"]
    assert (f["last_payment_month"], f["months_paid"], f["missing_months"], f["gap_count"]) == (
        dt.date(2025, 3, 1), 3, 2, 1)
