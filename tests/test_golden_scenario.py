"""A small portfolio end to end: a repaid loan, a delinquent one, a pending one and one without payments.

The rows are made up for the tests; expected figures are derived by hand from the loading and status rules.
"""

from decimal import Decimal

import pytest

from lendspark import schemas as S
from lendspark.plans import jobs, reports
from lendspark.plans.quality import verify_staging
from helpers import day, empty_warehouse, money


def sample_sources(spark):
    """The four feeds. Loan A-302 was amended later, and the first payment of A-301 was sent twice."""
    customers = spark.createDataFrame(
        [(cid, f"First{cid}", f"Last{cid}", day("1971-08-19"), None, None, None, "Northfield", None, None, "CA", None)
         for cid in (41, 42, 43)], S.SRC_CUSTOMER)
    originations = spark.createDataFrame([
        (11, "A-301", 41, day("2023-05-02"), day("2023-05-09"), Decimal(4000), Decimal("0.110"), 12, "Personal", "Agent", "Approved", None),
        (12, "A-302", 42, day("2023-06-11"), day("2023-06-20"), Decimal(18000), Decimal("0.060"), 48, "Auto", "Online", "Approved", None),
        (13, "B-110", 43, day("2022-11-03"), None, Decimal(90000), Decimal("0.050"), 240, "Mortgage", "Branch", "Pending", None),
        (14, "B-111", 41, day("2023-07-01"), day("2023-07-08"), Decimal(2500), Decimal("0.125"), 6, "Personal", "Online", "Approved", None),
        (15, "A-302", 42, day("2023-06-11"), day("2023-06-20"), Decimal(18500), Decimal("0.060"), 48, "Auto", "Online", "Approved", None),
    ], S.SRC_ORIGINATION)
    disbursements = spark.createDataFrame([
        ("71", "A-301", "41", "2023-05-10", "4000.00", "Cash", "2023-05-10 08:15:00"),
        ("72", "A-302", "42", "2023-06-21", "17500.00", "Check", "2023-06-21 13:40:00"),
        ("73", "B-111", "41", "2023-07-09", "2500.00", "ACH", "2023-07-09 17:05:00"),
    ], S.DISBURSEMENT_FEED)
    repayments = spark.createDataFrame([
        ("501", "A-301", "41", "2023-06-10", "1600.00", "1500.00", "95.00", "5.00", "OnTime", "2023-06-10 07:30:00"),
        ("502", "A-301", "41", "2023-07-10", "2560.00", "2500.00", "60.00", "0.00", "OnTime", "2023-07-10 07:30:00"),
        ("503", "A-302", "42", "2023-08-01", "450.00", "360.00", "80.00", "10.00", "Late", "2023-08-04 19:00:00"),
        ("504", "A-302", "42", "2023-09-01", "450.00", "365.00", "85.00", "0.00", "Late", "2023-09-05 19:00:00"),
        ("505", "A-301", "41", "2023-06-10", "1600.00", "1500.00", "95.00", "5.00", "OnTime", "2023-06-11 07:30:00"),
    ], S.REPAYMENT_FEED)
    return {"customer": customers, "origination": originations,
            "disbursement": disbursements, "repayment": repayments}


# Date keys, disbursed, paid, outstanding, status and default flag of each loan. B-110 has no approval date, so its
# application dates it; its maturity lies after the calendar.
EXPECTED = {
    "A-301": (20230509, 20230510, 20240509, "4000.00", "4160.00", "0.00", "Closed", 0),
    "A-302": (20230620, 20230621, 20270620, "17500.00", "900.00", "16775.00", "Delinquent", 1),
    "B-110": (20221103, None, None, None, "0.00", None, "Pending", 0),
    "B-111": (20230708, 20230709, 20240108, "2500.00", "0.00", "2500.00", "Active", 0),
}


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    work = str(tmp_path_factory.mktemp("golden"))
    sources = sample_sources(spark)
    published = jobs.run_daily_etl(spark, sources, f"{work}/staging", f"{work}/warehouse",
                                   empty_warehouse(spark))
    return work, sources, published


def test_first_load_matches_hand_derived_loans(spark, first_run):
    _, _, published = first_run
    tables = jobs.read_version(spark, published)
    assert tables["dim_date"].count() == 4018
    assert tables["dim_customer"].count() == 3
    assert tables["fact_repayment"].count() == 4
    loans = {r["LoanID"]: r for r in tables["fact_loan"].collect()}
    found = {loan: (r["OriginationDateKey"], r["DisbursementDateKey"], r["MaturityDateKey"], r["DisbursedAmount"], r["TotalPaidAmount"],
                    r["OutstandingPrincipal"], r["Status"], r["DefaultFlag"]) for loan, r in loans.items()}
    assert found == {loan: (*e[:3], *map(money, e[3:6]), *e[6:]) for loan, e in EXPECTED.items()}
    assert sorted(r["LoanKey"] for r in loans.values()) == [1, 2, 3, 4]
    assert loans["A-302"]["ApprovedAmount"] == money(18500)  # the record with the higher id wins


def rows_of(df, *columns):
    return {tuple(r[c] for c in columns) for r in df.collect()}


def test_reports_over_first_load(spark, first_run):
    _, _, published = first_run
    t = jobs.read_version(spark, published)
    loans, payments, customers = t["fact_loan"], t["fact_repayment"], t["dim_customer"]
    totals = reports.portfolio_totals(loans)
    assert rows_of(totals, "approved", "disbursed", "repaid", "outstanding") == {
        (money(115000), money(24000), money(5060), money(19275))}
    assert rows_of(reports.default_summary(loans), "loan_count", "default_count", "default_rate") == {(4, 1, 0.25)}
    assert rows_of(reports.origination_trend(loans), "Year", "Month", "loan_count", "approved") == {
        (2022, 11, 1, money(90000)), (2023, 5, 1, money(4000)), (2023, 6, 1, money(18500)), (2023, 7, 1, money(2500))}
    assert rows_of(reports.default_trend(loans), "Year", "Month", "loan_count", "default_count", "default_rate") == {
        (2022, 11, 1, 0, 0.0), (2023, 5, 1, 0, 0.0), (2023, 6, 1, 1, 1.0), (2023, 7, 1, 0, 0.0)}
    assert rows_of(reports.repayment_trend(payments), "Year", "Month", "payment_count", "amount") == {
        (2023, 6, 1, money(1600)), (2023, 7, 1, money(2560)), (2023, 8, 1, money(450)), (2023, 9, 1, money(450))}


def test_breakdowns_over_first_load(spark, first_run):
    _, _, published = first_run
    t = jobs.read_version(spark, published)
    loans, customers = t["fact_loan"], t["dim_customer"]
    measures = ("loan_count", "approved", "repaid", "outstanding", "default_count")
    assert rows_of(reports.breakdown_by_loan_type(loans), "LoanType", *measures) == {
        ("Personal", 2, money(6500), money(4160), money(2500), 0), ("Auto", 1, money(18500), money(900), money(16775), 1),
        ("Mortgage", 1, money(90000), money(0), money(0), 0)}
    assert rows_of(reports.breakdown_by_channel(loans), "Channel", *measures) == {
        ("Agent", 1, money(4000), money(4160), money(0), 0), ("Online", 2, money(21000), money(900), money(19275), 1),
        ("Branch", 1, money(90000), money(0), money(0), 0)}
    assert rows_of(reports.breakdown_by_status(loans), "Status", "loan_count", "outstanding", "default_rate") == {
        ("Closed", 1, money(0), 0.0), ("Delinquent", 1, money(16775), 1.0), ("Pending", 1, money(0), 0.0), ("Active", 1, money(2500), 0.0)}
    assert rows_of(reports.breakdown_by_customer(loans, customers), "CustomerID", "LastName", *measures) == {
        (41, "Last41", 2, money(6500), money(4160), money(2500), 0), (42, "Last42", 1, money(18500), money(900), money(16775), 1),
        (43, "Last43", 1, money(90000), money(0), money(0), 0)}


def test_segments_periods_and_star_join_over_first_load(spark, first_run):
    work, _, published = first_run
    t = jobs.read_version(spark, published)
    loans = t["fact_loan"]
    # No default and 104 percent collected, nothing collected, nothing disbursed, and last the segment in default.
    assert rows_of(reports.segment_ranking(loans), "LoanType", "Channel", "segment_rank") == {
        ("Personal", "Agent", 1), ("Personal", "Online", 2), ("Mortgage", "Branch", 3), ("Auto", "Online", 4)}
    assert rows_of(reports.period_slice(loans, "disbursement", "quarter"), "Year", "Quarter", "loan_count", "disbursed") == {
        (2023, 2, 2, money(21500)), (2023, 3, 1, money(2500))}
    assert rows_of(reports.period_slice(loans, "maturity", "year"), "Year", "loan_count") == {(2024, 2), (2027, 1)}
    joined = reports.repayment_star_join(t["fact_repayment"], loans, t["dim_customer"])
    assert rows_of(joined, "LoanID", "PaymentDate", "PaymentAmount", "LoanType", "LoanStatus", "LastName") == {
        ("A-301", day("2023-06-10"), money(1600), "Personal", "Closed", "Last41"),
        ("A-301", day("2023-07-10"), money(2560), "Personal", "Closed", "Last41"),
        ("A-302", day("2023-08-01"), money(450), "Auto", "Delinquent", "Last42"),
        ("A-302", day("2023-09-01"), money(450), "Auto", "Delinquent", "Last42")}
    counts = verify_staging(jobs.staged_tables(spark, jobs.completed_staging(spark, f"{work}/staging", "")))
    assert rows_of(counts, "table_name", "row_count", "is_empty") == {
        ("customer", 3, False), ("origination", 5, False), ("disbursement", 3, False), ("repayment", 5, False)}


def test_second_run_changes_nothing(spark, first_run):
    work, sources, published = first_run
    again = jobs.run_daily_etl(spark, sources, f"{work}/staging", f"{work}/warehouse")
    assert again != published
    before, after = jobs.read_version(spark, published), jobs.read_version(spark, again)
    for name in ("dim_date", "dim_customer", "fact_loan", "fact_repayment"):
        assert before[name].exceptAll(after[name]).count() == 0, name
        assert after[name].exceptAll(before[name]).count() == 0, name


def test_null_amount_late_payment_reinserts_each_run_unless_null_safe(spark, tmp_path):
    from lendspark.plans.jobs import staged_tables
    sources = sample_sources(spark)
    # A late payment without an amount, for the loan without payments.
    extra = spark.createDataFrame([("506", "B-111", "41", "2023-08-12", None, "300.00", "20.00", "0.00",
                                    "Late", "2023-08-15 10:00:00")], S.REPAYMENT_FEED)
    sources["repayment"] = sources["repayment"].unionByName(extra)
    jobs.ingest(spark, sources, str(tmp_path / "staging"))
    staged = staged_tables(spark, str(tmp_path / "staging"))
    for null_safe, rows, status in ((False, 2, "Delinquent"), (True, 1, "Active")):
        root = str(tmp_path / f"warehouse-{null_safe}")
        jobs.transform(spark, staged, root, empty_warehouse(spark), null_safe=null_safe)
        second = jobs.transform(spark, staged, root, null_safe=null_safe)
        t = jobs.read_version(spark, second)
        assert t["fact_repayment"].where("PaymentAmount IS NULL").count() == rows
        assert t["fact_loan"].where("LoanID = 'B-111'").first()["Status"] == status
