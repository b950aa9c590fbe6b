"""Constraint checks find planted violations; the run log folds events; jobs resume and replay."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendspark import queries
from lendspark import schemas as S
from lendspark.operators.calendar import build_calendar
from lendspark.plans import jobs, model, quality
from lendspark.sources import read_table
from helpers import data_dir, ts


def event(log_id, name, status, at, notes=None):
    return (log_id, name, status, ts(at), notes)


def test_checks_find_planted_violations_and_pass_clean_data(spark):
    folder = data_dir("sf0.001")
    cust = read_table(spark, folder, "warehouse_customer")
    loan = read_table(spark, folder, "warehouse_loan")
    pay = read_table(spark, folder, "warehouse_repayment")
    cal = build_calendar(spark)
    clean = quality.check_foreign_keys(quality.warehouse_relationships(cust, loan, pay, cal))
    assert clean.where("enforced").count() == 0
    bad_loan = loan.limit(1).withColumn("CustomerID", F.lit(-1).cast("bigint")) \
        .withColumn("MaturityDateKey", F.lit(20310101))
    found = {(r["child_column"], r["child_value"]) for r in quality.check_foreign_keys(
        quality.warehouse_relationships(cust, loan.unionByName(bad_loan), pay, cal)).where("enforced").collect()}
    assert found == {("CustomerID", "-1"), ("MaturityDateKey", "20310101")}
    dupes = quality.check_unique_keys([("warehouse_loan", "LoanKey", loan.unionByName(loan.limit(2)))]).collect()
    assert len(dupes) == 2 and all(r["occurrences"] == 2 for r in dupes)
    checks = {r["check_name"]: r["violations"] for r in
              quality.verify_warehouse(spark, cust, loan.unionByName(bad_loan), pay).collect()}
    assert checks["one_row_per_loan"] == 1 and checks["date_keys_in_calendar"] >= 1


def test_a_run_that_completed_and_later_failed_is_finished(spark):
    events = [event(5, "daily_master", "Completed", "2026-01-01 02:00:00"), event(5, "daily_master", "Failed", "2026-01-01 03:00:00")]
    assert not jobs.is_unfinished(spark.createDataFrame(events, S.RUN_EVENTS))
    assert jobs.is_unfinished(spark.createDataFrame([*events, event(6, "daily_master", "Failed", "2026-01-02 03:00:00")], S.RUN_EVENTS))
    assert not jobs.is_unfinished(spark.createDataFrame([], S.RUN_EVENTS))


def test_propensity_model_beats_chance_on_held_out_loans(spark):
    folder = data_dir("sf0.01")
    loans, payments = (read_table(spark, folder, name) for name in ("warehouse_loan", "warehouse_repayment"))
    # What the model is told of 2024 doesn't depend on later payments; the labels come from these alone.
    features = model.loan_features(loans, payments, 20241231)
    known = payments.where("PaymentDateKey <= 20241231")
    assert sorted(features.collect()) == sorted(model.loan_features(loans, known, 20241231).collect())
    assert model.training_rows(loans, known, 20241231, 20251231).where("label = 1").count() == 0
    # Learned from the defaults of 2024 and tested on those of 2025, of which the larger tables have enough.
    many = [read_table(spark, data_dir("sf0.1"), name) for name in ("warehouse_loan", "warehouse_repayment")]
    train, test = (model.training_rows(*many, year * 10000 + 1231, (year + 1) * 10000 + 1231) for year in (2023, 2024))
    assert model.area_under_roc(model.train(train), test) > 0.7
    scored = model.default_propensity(loans, payments).collect()
    assert scored and all(0.0 <= r["default_probability"] <= 1.0 for r in scored)
    assert model.default_propensity(loans, payments.limit(0)).count() == 0


def test_preview_counts_every_published_row_once(spark):
    counts = {(r["table_name"], r["change"]): r["row_count"]
              for r in queries.preview_daily_load(spark, data_dir("sf0.001")).collect()}
    assert len(counts) == 9
    for table, name in S.PUBLISHED.items():
        published = read_table(spark, data_dir("sf0.001"), name).count()
        assert counts[table, "updated"] + counts[table, "unchanged"] == published
