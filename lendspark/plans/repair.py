"""Find and repair what repeated daily loads leave behind in the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark import schemas as S
from lendspark.operators.dedup import latest_per_key, newest_first
from lendspark.plans import jobs
from lendspark.plans.runs import RunLog
from lendspark.plans.status import first_load_loan_status, refresh_loan_status

#: What makes two rows of the repayment fact the same payment; NULL amounts are equal.
PAYMENT = ["LoanID", "CustomerID", "PaymentDateKey", "PaymentAmount"]
#: What the payments decide about a loan, and how reports call it.
METRICS = {"TotalPaidAmount": "paid", "OutstandingPrincipal": "outstanding", "Status": "status", "DefaultFlag": "default_flag"}


def _metrics(fact_loan: DataFrame, prefix: str) -> DataFrame:
    return fact_loan.select("LoanID", *[F.col(c).alias(f"{prefix}_{name}") for c, name in METRICS.items()])


def without_repeated_payments(fact_repayment: DataFrame) -> DataFrame:
    """The row inserted last of each payment, unchanged."""
    return latest_per_key(fact_repayment, PAYMENT, newest_first(fact_repayment, PAYMENT, ["RepaymentKey"]))


def remove_repeated_payments(spark: SparkSession, warehouse_root: str, initial: Mapping[str, DataFrame],
                             run_log: RunLog | None = None) -> DataFrame:
    """Publish a warehouse without repeated payments, and report the loans that lost some.

    Starts from the version published last, or from ``initial``. Every loan is
    refreshed from the payments that stay. One row for each LoanID that lost payments, with what
    it lost and its balance, status and default flag from all payments and from the remaining ones.
    """
    before = jobs.current_warehouse(spark, warehouse_root, initial)

    def build(previous: Mapping[str, DataFrame], out_dir: str) -> None:
        def table(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{out_dir}/{name}")
            return spark.read.schema(jobs.TABLE_SCHEMAS[name]).parquet(f"{out_dir}/{name}")

        _, _, payments = jobs.side_by_side(
            lambda: table(jobs.extend_calendar(spark, previous.get("dim_date"), S.CALENDAR_START, S.CALENDAR_END), "dim_date"),
            lambda: table(previous["dim_customer"], "dim_customer"),
            lambda: table(without_repeated_payments(previous["fact_repayment"]), "fact_repayment"))
        table(refresh_loan_status(previous["fact_loan"], payments), "fact_loan")

    after = jobs.read_version(spark, jobs.publish_next(spark, warehouse_root, initial, run_log, build))
    principal = F.col("PrincipalComponent")
    removed = (before["fact_repayment"].select("LoanID", F.lit(1).alias("n"), principal.alias("principal"))
               .unionByName(after["fact_repayment"].select("LoanID", F.lit(-1).alias("n"), (-principal).alias("principal")))
               .groupBy("LoanID").agg(F.sum("n").alias("removed_payments"),
                                      F.coalesce(F.sum("principal"), F.lit(0)).cast(S.SUM_MONEY).alias("removed_principal"))
               .where("removed_payments > 0"))
    old = _metrics(refresh_loan_status(before["fact_loan"], before["fact_repayment"]), "old")
    shown = [f"{when}_{name}" for name in ("outstanding", "status", "default_flag") for when in ("old", "new")]
    return (removed.join(old, "LoanID", "left").join(_metrics(after["fact_loan"], "new"), "LoanID", "left")
            .select("LoanID", "removed_payments", "removed_principal", *shown))


def compare_with_rebuild(spark: SparkSession, staged: Mapping[str, DataFrame], previous: Mapping[str, DataFrame],
                         out_dir: str) -> DataFrame:
    """Loans whose metrics after today's load differ from those of a warehouse rebuilt from today's feeds alone.

    The load is written and checked below ``out_dir`` and never published. Its
    deduplicated and dated feeds serve the rebuild too. A loan that the feeds no longer hold is ``gone``.
    """
    daily = jobs.build_warehouse(spark, staged, previous, out_dir)["fact_loan"]
    loans, payments = (spark.read.parquet(f"{out_dir}/incoming/{name}") for name in ("loan", "repayment"))
    rebuilt = _metrics(first_load_loan_status(loans, payments), "rebuilt").withColumn("found", F.lit(True))
    pairs = [(f"daily_{name}", f"rebuilt_{name}") for name in METRICS.values()]
    same = F.lit(True)
    for ours, theirs in pairs:
        same &= F.col(ours).eqNullSafe(F.col(theirs))
    difference = F.when(F.col("found").isNull(), "gone").when(~same, "changed")
    return (_metrics(daily, "daily").join(rebuilt, "LoanID", "left").withColumn("difference", difference)
            .where("difference is not null").select("LoanID", "difference", *[c for pair in pairs for c in pair]))
