"""Upserts, surrogate keys, deduplication order and the calendar, on small built rows."""

import datetime as dt

import pytest

from lendspark import schemas as S
from lendspark.operators import build_calendar, extend_calendar
from lendspark.plans import dedup, loans
from lendspark.plans.status import refresh_loan_status
from helpers import day, money, ts


def customer(cid, city, created, email="a@example.com"):
    # A customer row made up for the test.
    return (cid, "Ann", "Lee", day("1990-05-01"), email, None, None, city, None, None, "US", ts(created))


def dim(spark, rows):
    return spark.createDataFrame([(k, *r) for k, r in rows], S.DIM_CUSTOMER)


# ------------------------------------------------------------ deduplication
def test_dated_version_beats_undated_with_higher_id(spark):
    rows = [(1, "L1", 5, day("2024-01-01"), None, money(100), None, 12, "Personal", "Online", "Approved",
             ts("2024-01-01 10:00:00")),
            (9, "L1", 5, day("2024-01-01"), None, money(200), None, 12, "Personal", "Online", "Approved", None)]
    out = dedup.dedup_originations(spark.createDataFrame(rows, S.STG_ORIGINATION)).collect()
    assert [r["LoanOriginationID"] for r in out] == [1]


def test_customer_tie_breaks_on_attributes_in_any_row_order(spark):
    rows = [customer(1, "A", "2024-01-01 00:00:00"), customer(1, "B", "2024-01-01 00:00:00")]
    for ordered in (rows, rows[::-1]):
        df = spark.createDataFrame(ordered, S.STG_CUSTOMER).repartition(3)
        assert [r["City"] for r in dedup.dedup_customers(df).collect()] == ["B"]


def test_restated_amount_is_a_second_payment_and_repeats_collapse(spark):
    def pay(rid, amount, created):
        return (rid, "L1", 5, day("2024-03-01"), money(amount), money(amount), money(0), money(0), "OnTime",
                ts(created))
    rows = [pay(1, 100, "2024-03-01 09:00:00"), pay(2, 110, "2024-03-02 09:00:00"),
            pay(3, 100, "2024-03-03 09:00:00"), pay(3, 100, "2024-03-03 09:00:00")]
    out = dedup.dedup_repayments(spark.createDataFrame(rows, S.STG_REPAYMENT))
    assert sorted((r["PaymentAmount"], r["RepaymentID"]) for r in out.collect()) == [
        (money(100), 3), (money(110), 2)]


def test_latest_disbursement_wins_without_summing(spark):
    rows = [(1, "L1", 5, day("2024-01-02"), money(600), "ACH", ts("2024-01-02 00:00:00")),
            (2, "L1", 5, day("2024-02-02"), money(400), "ACH", ts("2024-02-02 00:00:00"))]
    out = dedup.dedup_disbursements(spark.createDataFrame(rows, S.STG_DISBURSEMENT)).collect()
    assert [r["DisbursedAmount"] for r in out] == [money(400)]


# ------------------------------------------------------------------ calendar
def test_calendar_bounds_names_and_extension(spark):
    cal = build_calendar(spark, "2024-02-28", "2024-03-01").orderBy("DateKey").collect()
    assert [r["DateKey"] for r in cal] == [20240228, 20240229, 20240301]
    assert cal[1]["MonthName"] == "February" and cal[1]["DayOfWeekName"] == "Thursday"
    assert cal[0]["Quarter"] == 1
    assert build_calendar(spark, "2024-01-01", "2024-01-01").count() == 1
    with pytest.raises(ValueError):
        build_calendar(spark, "2024-01-02", "2024-01-01")
    grown = extend_calendar(spark, build_calendar(spark, "2024-01-01", "2024-01-10"), "2024-01-05", "2024-01-20")
    assert grown.count() == 20 and grown.select("DateKey").distinct().count() == 20


def test_maturity_clamps_to_month_end_and_calendar_drops_keys(spark):
    rows = [("L1", 1, day("2024-01-31"), day("2024-01-31"), money(1), None, 1, "P", "O", "Approved", None, None),
            ("L2", 1, day("2024-02-29"), None, money(1), None, None, "P", "O", "Approved", None, None),
            ("L3", 1, day("2030-12-30"), day("2031-01-02"), money(1), None, 1, "P", "O", "Approved", None, None),
            ("L4", 1, day("2024-01-01"), None, money(1), None, 360, "P", "O", "Approved",
             day("2031-01-02"), money(5))]
    schema = ("LoanID string, CustomerID bigint, ApplicationDate date, ApprovalDate date, "
              "ApprovedAmount decimal(18,2), InterestRate decimal(5,4), LoanTermMonths int, LoanType string, "
              "Channel string, Status string, DisbursementDate date, DisbursedAmount decimal(18,2)")
    attached = spark.createDataFrame(rows, schema)
    dates = {r["LoanID"]: r for r in loans.derive_loan_dates(attached).collect()}
    assert dates["L1"]["MaturityDate"] == dt.date(2024, 2, 29)
    assert dates["L2"]["MaturityDate"] is None
    keyed = {r["LoanID"]: r for r in loans.loan_date_keys(attached, build_calendar(spark)).collect()}
    assert "L3" not in keyed
    assert keyed["L4"]["DisbursementDateKey"] is None and keyed["L4"]["DisbursedAmount"] == money(5)
    assert keyed["L4"]["MaturityDateKey"] is None


def test_latest_version_does_not_depend_on_row_order_or_partitions(spark):
    import random
    rng = random.Random(7)
    rows = []
    for i in range(300):
        loan = f"L{rng.randrange(40)}"
        created = None if rng.random() < 0.2 else ts(f"2024-01-{rng.randrange(1, 4):02d} 00:00:00")
        rows.append((rng.randrange(5), loan, 5, day("2024-01-01"), None, money(rng.randrange(3)), None, 12,
                     rng.choice(["Personal", "Auto", None]), "Online", "Approved", created))
    expected = sorted(dedup.dedup_originations(spark.createDataFrame(rows, S.STG_ORIGINATION)).collect())
    for seed, parts in ((1, 1), (2, 3), (3, 7)):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, S.STG_ORIGINATION).repartition(parts)
        assert sorted(dedup.dedup_originations(df).collect()) == expected
