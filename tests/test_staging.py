"""Staging rules on built rows with odd values, and the landing round trip."""

import datetime as dt

from lendspark import schemas as S
from lendspark.plans import staging
from helpers import money


def feed_row(**over):
    base = {"RepaymentID": "1", "LoanID": "LN-1", "CustomerID": "5", "PaymentDate": "2024-03-01",
            "PaymentAmount": "100.00", "PrincipalComponent": "90.00", "InterestComponent": "10.00",
            "LateFee": "0.00", "PaymentStatus": "OnTime", "CreatedDate": "2024-03-01 09:00:00"}
    base.update(over)
    return tuple(base[f.name] for f in S.REPAYMENT_FEED.fields)


# Odd rows made up for the test: each breaks or stretches one parsing rule.
CASES = [
    ("plain", feed_row(), True),
    ("blanks around numbers", feed_row(PaymentAmount=" 100.5 ", RepaymentID="\t7 "), True),
    ("thousands separator", feed_row(PaymentAmount="1,234.50"), False),
    ("currency sign", feed_row(PaymentAmount="$245.10"), False),
    ("three decimals", feed_row(PaymentAmount="1.005"), False),
    ("not a number", feed_row(LateFee="n/a"), False),
    ("day first date", feed_row(PaymentDate="01/03/2024"), False),
    ("impossible date", feed_row(PaymentDate="2023-02-30"), False),
    ("date in 2031", feed_row(PaymentDate="2031-01-02"), True),
    ("timestamp without seconds", feed_row(CreatedDate="2024-03-01 09:00"), False),
    ("negative id", feed_row(RepaymentID="-4"), True),
    ("missing loan", feed_row(LoanID=None), False),
    ("missing amount", feed_row(PaymentAmount=None), True),
    ("missing date", feed_row(PaymentDate=None), True),
    ("long status", feed_row(PaymentStatus="OnTime (autopay retry 2)"), False),
    ("status kept exactly", feed_row(PaymentStatus="Late "), True),
    ("loan id with trailing blank kept", feed_row(LoanID="LN-1 "), True),
    ("id too large", feed_row(RepaymentID="99999999999999999999"), False),
]


def test_each_odd_row_stages_or_is_rejected(spark):
    by_label = {}
    for label, raw, ok in CASES:
        out = staging.classify(spark.createDataFrame([raw], S.REPAYMENT_FEED), "repayment").first()
        by_label[label] = out
        assert (out["reason"] is None) == ok, (label, out["reason"])
        assert (out["record"] is None) == ok, label
    assert by_label["blanks around numbers"]["PaymentAmount"] == money("100.50")
    assert by_label["blanks around numbers"]["RepaymentID"] == 7
    assert by_label["status kept exactly"]["PaymentStatus"] == "Late "
    assert by_label["loan id with trailing blank kept"]["LoanID"] == "LN-1 "
    assert by_label["plain"]["CreatedDate"] == dt.datetime(2024, 3, 1, 9, 0, 0)
    assert by_label["date in 2031"]["PaymentDate"] == dt.date(2031, 1, 2)
    assert "unparseable:PaymentAmount" in by_label["thousands separator"]["reason"]


def test_staged_plus_rejected_is_the_input(spark, tmp_dir):
    rows = [r for _, r, _ in CASES] * 2
    df = spark.createDataFrame(rows, S.REPAYMENT_FEED)
    staging.land(staging.classify(df, "repayment"), "repayment", tmp_dir)
    staged = staging.staging_table(spark, tmp_dir, "repayment").count()
    rejected = staging.quarantine_table(spark, tmp_dir, "repayment").count()
    assert staged + rejected == len(rows)
    assert staged == 2 * sum(ok for _, _, ok in CASES)
    counts = staging.landed_counts(spark, tmp_dir, "repayment").first()
    assert (counts["staged_rows"], counts["rejected_rows"]) == (staged, rejected)
    # Landing again replaces the snapshot instead of appending to it.
    staging.land(staging.classify(df.limit(3), "repayment"), "repayment", tmp_dir)
    assert staging.staging_table(spark, tmp_dir, "repayment").count() <= 3


def test_customer_text_limits_and_required_id(spark):
    # Customer rows made up for the test, with an over-long phone number.
    def cust(cid, phone=None, first="Ann"):
        return (cid, first, "Lee", None, None, phone, None, None, None, None, None, None)
    rows = [cust(1), cust(None), cust(2, phone="1" * 21), cust(3, phone="1" * 20), cust(4, first="Zoë")]
    out = {r["CustomerID"]: r["reason"] for r in
           staging.classify(spark.createDataFrame(rows, S.SRC_CUSTOMER), "customer").collect()}
    assert out[1] is None and out[3] is None and out[4] is None
    assert out[None] == "required:CustomerID"
    assert out[2] == "too_long:Phone"


def test_feed_column_violations_count_rows_per_rule(spark):
    rows = [feed_row(PaymentAmount="x"), feed_row(PaymentAmount="y", LoanID=None), feed_row()]
    out = {(r["column_name"], r["rule"]): r["violation_count"] for r in
           staging.feed_column_violations(spark.createDataFrame(rows, S.REPAYMENT_FEED), "repayment").collect()}
    assert out == {("PaymentAmount", "unparseable"): 2, ("LoanID", "required"): 1}


def test_missing_created_date_column_gets_load_time(spark):
    df = spark.createDataFrame([(1, "Ann")], "CustomerID bigint, FirstName string")
    stamped = staging.fill_created_date(df, dt.datetime(2026, 2, 1, 1, 0))
    assert stamped.first()["CreatedDate"] == dt.datetime(2026, 2, 1, 1, 0)
    with_null = spark.createDataFrame([(1, "Ann", None)], "CustomerID bigint, FirstName string, "
                                                           "CreatedDate timestamp_ntz")
    assert staging.fill_created_date(with_null, dt.datetime(2026, 2, 1)).first()["CreatedDate"] is None


def test_csv_feed_round_trip_keeps_text_and_reads_empty_fields_as_null(spark, tmp_path):
    from lendspark.sources import read_csv_feed
    path = tmp_path / "loan_repayment.csv"
    # Made-up feed lines for the test, one with an empty field and one with blanks.
    path.write_text("RepaymentID,LoanID,CustomerID,PaymentDate,PaymentAmount,PrincipalComponent,"
                    "InterestComponent,LateFee,PaymentStatus,CreatedDate\n"
                    "1,LOAN-1,5,2024-02-15,320.00,250.00,70.00,0.00,OnTime,2024-02-15 09:00:00\n"
                    "2,LOAN-1 ,5,2024-03-15,,250.00,70.00,0.00,Late ,2024-03-15 09:00:00\n")
    df = read_csv_feed(spark, str(path), S.STG_REPAYMENT)
    rows = sorted(df.collect(), key=lambda r: r["RepaymentID"])
    assert rows[0]["PaymentAmount"] == "320.00"
    assert rows[1]["PaymentAmount"] is None
    assert rows[1]["LoanID"] == "LOAN-1 " and rows[1]["PaymentStatus"] == "Late "
    staged = staging.stage(df, "repayment").collect()
    assert len(staged) == 2
