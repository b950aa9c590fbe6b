"""Landing whole CSV records, dated extracts and repaired rows, and balances updated from a day's payments.

All feed rows are made up for the tests.
"""

import datetime as dt

import pytest

from lendspark import queries
from lendspark import schemas as S
from lendspark.plans import jobs, staging, status
from lendspark.sources import MissingColumnsError, files_identity, read_parquet_feed, read_table
from helpers import data_dir, day, money

HEADER = ",".join(S.STG_DISBURSEMENT.fieldNames())


def test_records_with_other_field_counts_are_set_aside_whole(spark, tmp_path):
    good = ['1,L-1,5,2024-03-04,70.00,"by\nhand, ""urgent""",2024-03-04 10:00:00', "2,L-2,5,2024-03-04,80.00,,2024-03-04 10:00:00"]
    bad = ["3,L-3,5,2024-03-04,1,234.50,ACH,2024-03-04 10:00:00", "4,L-4,5", '5,L-5,5,2024-03-04,9.00,"a,\nb"']
    (tmp_path / "a.csv").write_text("\n".join([HEADER, good[0], *bad, ""]))
    (tmp_path / "b.csv").write_text("\n".join([HEADER, good[1], bad[1], "6,,5,2024-03-04,9.00,ACH,2024-03-04 10:00:00", ""]))
    found = staging.land_csv(spark, {"disbursement": str(tmp_path)}, str(tmp_path / "staging"))
    assert sorted((r.field_count, r.record) for r in found.collect()) == sorted([(8, bad[0]), (3, bad[1]), (3, bad[1]), (6, bad[2])])
    rows = {r.DisbursementID: r.DisbursementMethod for r in staging.staging_table(spark, str(tmp_path / "staging"), "disbursement").collect()}
    assert rows == {1: 'by\nhand, "urgent"', 2: None}
    reasons = [r.reason for r in staging.quarantine_table(spark, str(tmp_path / "staging"), "disbursement").collect()]
    assert sorted(reasons) == ["malformed record"] * 4 + ["required:LoanID"]


def test_extracts_are_appended_once(spark, tmp_path):
    root = str(tmp_path / "staging")
    feeds = {feed: read_table(spark, data_dir("sf0.001"), name) for feed, name in S.SOURCES.items()}
    for append in (False, True, True):  # the last run is a retry
        jobs.ingest_extracts(spark, feeds, root, dt.date(2025, 12, 31), append)
    for feed in S.FEEDS:
        landed, wanted = staging.staging_table(spark, root, feed), staging.stage(feeds[feed], feed)
        assert landed.exceptAll(wanted).isEmpty() and wanted.exceptAll(landed).isEmpty()
        counts = staging.extract_counts(spark, root, feed).orderBy("extract_date").collect()
        assert counts[0].extract_date == dt.date(2025, 12, 31) and counts[-1].total_rows == landed.count()


def payment(number, date="2024-05-06", amount="10.00", state="OnTime", loan="L-1"):
    return (number, loan, "5", date, amount, amount, "0.00", "0.00", state, "2024-05-06 10:00:00")


def test_rows_written_differently_return_to_staging_once(spark, tmp_path):
    root = str(tmp_path)
    rows = [payment("1"), payment("2", date="17/05/2024"), payment("3", amount="$1,234.50"), payment("4", state="Late (called, will pay on Friday)"),
            payment("5", amount="1,23"), payment("6", date="2024/05/06"), payment(None, amount="$7.00"), payment("2", date="17/05/2024"),
            payment("8", state="A status that is simply too long"), payment("9", date="31/02/2024")]
    staging.land(staging.classify(spark.createDataFrame(rows, S.REPAYMENT_FEED), "repayment"), "repayment", root)
    before = staging.quarantine_table(spark, root, "repayment").collect()
    found = staging.reprocess_quarantine(spark, root, "repayment").collect()
    assert sorted((r.RepaymentID, r.PaymentDate, r.PaymentAmount, r.PaymentStatus) for r in found) == [
        (2, day("2024-05-17"), money(10), "OnTime"), (2, day("2024-05-17"), money(10), "OnTime"),
        (3, day("2024-05-06"), money("1234.50"), "OnTime"), (4, day("2024-05-06"), money(10), "Late")]
    for _ in range(2):  # a second run finds nothing more
        assert sorted(r.RepaymentID for r in staging.staging_table(spark, root, "repayment").collect()) == [1, 2, 2, 3, 4]
        left = staging.quarantine_table(spark, root, "repayment").collect()
        assert len(left) == 5 and set(left) < set(before)
        assert staging.reprocess_quarantine(spark, root, "repayment").count() == 0
    staging.land(staging.classify(spark.createDataFrame(rows, S.REPAYMENT_FEED), "repayment"), "repayment", root)
    assert staging.quarantine_table(spark, root, "repayment").count() == len(before)  # a new snapshot starts anew


def test_parquet_extract_without_a_declared_column_is_refused_by_name(spark, tmp_path):
    rows = spark.createDataFrame([payment("1")], S.REPAYMENT_FEED)
    rows.drop("PaymentAmount", "LateFee").write.parquet(f"{tmp_path}/short")
    rows.selectExpr("'north' as Region", *reversed(rows.columns)).write.parquet(f"{tmp_path}/wide")
    with pytest.raises(MissingColumnsError, match="PaymentAmount, LateFee"):
        read_parquet_feed(spark, f"{tmp_path}/short", S.REPAYMENT_FEED)
    assert read_parquet_feed(spark, f"{tmp_path}/wide", S.REPAYMENT_FEED).collect() == rows.collect()
    same = files_identity(spark, [f"{tmp_path}/wide"])
    assert same == files_identity(spark, [f"{tmp_path}/wide"]) != files_identity(spark, [f"{tmp_path}/short"])
