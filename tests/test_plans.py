"""Plan properties: no cartesian products, no Python UDFs, filters and column pruning reach the scan."""

import re

import pytest

from lendspark import queries
from lendspark import schemas as S
from lendspark.plans import quality
from helpers import data_dir, day, money

FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython")

JOBS = ["dedup_repayments", "first_load_loan_status", "refresh_loan_status", "repayment_star_join",
        "collections_worklist", "check_foreign_keys", "verify_warehouse", "breakdown_by_customer",
        "segment_ranking", "late_arriving_payments", "orphan_records", "customer_change_audit"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_product_or_python_udf(spark, name):
    plan = plan_of(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert not FORBIDDEN.search(plan), name


def test_report_scan_reads_only_needed_columns_and_pushes_filters(spark):
    plan = plan_of(queries.collections_worklist(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(Status), EqualTo(Status,Delinquent)]" in plan
    loan_scan = [line for line in plan.splitlines() if "warehouse_loan" in line and "FileScan" in line]
    assert loan_scan and all("ApprovedAmount" not in line for line in loan_scan)


def test_only_restated_payments_are_aggregated(spark):
    rows = [(n, loan, 5, day("2024-03-01"), money(amount), None, None, None, "OnTime", None) for n, (loan, amount) in enumerate(
        [("L1", 100), ("L1", 110), ("L1", None), ("L2", 100), ("L2", None), ("L3", None), ("L4", 7)])]
    found = quality.restated_payments(spark.createDataFrame(rows, S.STG_REPAYMENT))
    assert [tuple(r) for r in found.collect()] == [("L1", 5, day("2024-03-01"), 3, 2, money(100), money(110), money(210))]
    # The plan reads from its last step down: no aggregate sees the loan-days that the window leaves out.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan[plan.rindex("Aggregate"):plan.index("Window")]
