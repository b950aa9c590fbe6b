"""Data quality jobs: key and relationship checks, checklists and audits.

Every job returns the findings as a DataFrame; an empty result (or a
``passed`` flag) means the rule holds. Child rows are counted per value
before any anti join, and payments are counted per loan before they meet the
loans, so no hot key reaches a join as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark import schemas as S
from lendspark.functions import measures as M
from lendspark.functions.dates import date_key, key_to_date
from lendspark.operators.calendar import in_calendar
from lendspark.operators.checks import as_text, check_foreign_key, check_unique, count_column_violations
from lendspark.plans.status import apply_status_rules, repayment_totals


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique_keys(keyed: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Key values in two or more rows, for each (table name, key column, table)."""
    parts = [check_unique(df.select(col), [col]).select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
        as_text(F.col(col)).alias("key_value"), F.col("occurrences").cast("bigint"))
        for table, col, df in keyed]
    return _union(parts)


def warehouse_relationships(dim_customer: DataFrame, fact_loan: DataFrame, fact_repayment: DataFrame,
                            dim_date: DataFrame, names: dict[str, str] | None = None):
    """(child table, child column, child, parent, parent column, enforced) of the star schema."""
    n = {"fact_loan": "fact_loan", "fact_repayment": "fact_repayment", **(names or {})}
    return [
        (n["fact_loan"], "CustomerID", fact_loan, dim_customer, "CustomerID", True),
        (n["fact_loan"], "OriginationDateKey", fact_loan, dim_date, "DateKey", True),
        (n["fact_loan"], "DisbursementDateKey", fact_loan, dim_date, "DateKey", True),
        (n["fact_loan"], "MaturityDateKey", fact_loan, dim_date, "DateKey", True),
        (n["fact_repayment"], "CustomerID", fact_repayment, dim_customer, "CustomerID", True),
        (n["fact_repayment"], "PaymentDateKey", fact_repayment, dim_date, "DateKey", True),
        (n["fact_repayment"], "LoanID", fact_repayment, fact_loan, "LoanID", False),
    ]


def check_foreign_keys(relationships) -> DataFrame:
    """Child values without a parent, per relationship; NULL children pass."""
    parts = []
    for table, col, child, parent, parent_col, enforced in relationships:
        orphans = check_foreign_key(child.select(col), col, parent.select(parent_col), parent_col,
                                    bounded_parent=(parent_col == "DateKey"))
        parts.append(orphans.select(
            F.lit(table).alias("child_table"), F.lit(col).alias("child_column"),
            as_text(F.col("_child_value")).alias("child_value"),
            F.col("row_count").cast("bigint"), F.lit(enforced).alias("enforced")))
    return _union(parts)


def check_warehouse_columns(dim_customer: DataFrame, fact_loan: DataFrame, fact_repayment: DataFrame,
                            names: dict[str, str] | None = None) -> DataFrame:
    """How many rows break each required-column and text-length rule of the warehouse."""
    parts = []
    for table, df in {"dim_customer": dim_customer, "fact_loan": fact_loan, "fact_repayment": fact_repayment}.items():
        found = count_column_violations(df, S.WAREHOUSE_REQUIRED[table], S.WAREHOUSE_TEXT_LIMITS[table])
        parts.append(found.select(F.lit((names or {}).get(table, table)).alias("table_name"), "*",
                                  (F.col("violations") == 0).alias("passed")))
    return _union(parts)


def verify_staging(staged: dict[str, DataFrame]) -> DataFrame:
    """Row count of each staging table, and whether it is empty."""
    parts = [df.agg(F.lit(feed).alias("table_name"), M.row_count().alias("row_count"))
             for feed, df in staged.items()]
    return _union(parts).withColumn("is_empty", F.col("row_count") == 0)


def verify_warehouse(spark: SparkSession, dim_customer: DataFrame, fact_loan: DataFrame,
                     fact_repayment: DataFrame, start=S.CALENDAR_START, end=S.CALENDAR_END) -> DataFrame:
    """The post-load checklist: one row per check with its violations."""

    def groups_over_one(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        return g.agg(F.lit(name).alias("check_name"), F.count_if(F.col("_n") > 1).cast("bigint").alias("violations"))

    carried = fact_loan.select(
        "LoanID", "DisbursedAmount", "TotalPaidAmount", "OutstandingPrincipal", "Status", "DefaultFlag",
        *[F.col(c).alias("_stored_" + c) for c in S.LOAN_METRIC_COLUMNS])
    refreshed = apply_status_rules(carried, repayment_totals(fact_repayment))
    stale = F.lit(False)
    for c in S.LOAN_METRIC_COLUMNS:
        stale = stale | ~F.col(c).eqNullSafe(F.col("_stored_" + c))
    metrics = refreshed.agg(F.lit("loan_metrics_current").alias("check_name"),
                            F.count_if(stale).cast("bigint").alias("violations"))

    cells = [F.when(F.col(c).isNotNull() & ~in_calendar(_key_date(c), start, end), 1).otherwise(0)
             for c in ("OriginationDateKey", "DisbursementDateKey", "MaturityDateKey")]
    loan_cells = fact_loan.agg(F.sum(cells[0] + cells[1] + cells[2]).alias("_v"))
    pay_cells = fact_repayment.agg(F.sum(F.when(F.col("PaymentDateKey").isNotNull()
                                                & ~in_calendar(_key_date("PaymentDateKey"), start, end), 1)
                                         .otherwise(0)).alias("_v"))
    keys = loan_cells.unionByName(pay_cells).agg(
        F.lit("date_keys_in_calendar").alias("check_name"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("violations"))

    out = _union([
        groups_over_one(dim_customer, ["CustomerID"], "one_row_per_customer"),
        groups_over_one(fact_loan, ["LoanID"], "one_row_per_loan"),
        groups_over_one(fact_repayment, S.PAYMENT_KEY, "one_row_per_payment"),
        metrics, keys,
    ])
    return out.withColumn("passed", F.col("violations") == 0)


def _key_date(col: str):
    # A key that is not a real date counts as outside the calendar.
    return F.coalesce(key_to_date(F.col(col)), F.lit("0001-01-01").cast("date"))


def payment_component_mismatch(payments: DataFrame) -> DataFrame:
    """Payments whose principal, interest and fee do not add up to the amount."""
    parts = (F.col("PrincipalComponent") + F.col("InterestComponent") + F.col("LateFee")).cast("decimal(20,2)")
    complete = payments.where(F.col("PaymentAmount").isNotNull() & F.col("PrincipalComponent").isNotNull()
                              & F.col("InterestComponent").isNotNull() & F.col("LateFee").isNotNull())
    return (complete.withColumn("parts_total", parts)
            .where(F.col("parts_total") != F.col("PaymentAmount"))
            .select("LoanID", "CustomerID", "PaymentDate", "PaymentAmount", "parts_total",
                    (F.col("PaymentAmount") - F.col("parts_total")).cast("decimal(21,2)").alias("difference")))


def restated_payments(payments: DataFrame) -> DataFrame:
    """Loan-days holding two or more different payment amounts.

    These are few. The sorted payments of each loan-day are looked at in turn,
    so that only restated ones reach the aggregate and a task keeps no table of all loan-days.
    """
    loan_day = Window.partitionBy("LoanID", "CustomerID", "PaymentDate")
    differ = F.min("PaymentAmount").over(loan_day) < F.max("PaymentAmount").over(loan_day)
    restated = payments.withColumn("_differ", differ).where("_differ")
    return (restated.groupBy("LoanID", "CustomerID", "PaymentDate")
            .agg(M.row_count().alias("payment_count"),
                 F.count_distinct("PaymentAmount").cast("bigint").alias("distinct_amounts"),
                 F.min("PaymentAmount").alias("min_amount"),
                 F.max("PaymentAmount").alias("max_amount"),
                 M.money_sum("PaymentAmount").alias("total_amount"))
            .where(F.col("distinct_amounts") >= 2))


def late_arriving_payments(payments: DataFrame, fact_repayment: DataFrame, previous_load="2025-12-31",
                           start=S.CALENDAR_START) -> DataFrame:
    """Payments dated up to the previous load that the published fact does not hold yet."""
    candidates = payments.where(F.col("PaymentDate").between(F.lit(start), F.lit(previous_load).cast("date")))
    candidates = candidates.withColumn("_key", date_key(F.col("PaymentDate")))
    published = fact_repayment.select(*[F.col(c).alias("_p_" + c) for c in S.PAYMENT_KEY])
    cond = ((candidates["LoanID"] == published["_p_LoanID"])
            & (candidates["CustomerID"] == published["_p_CustomerID"])
            & (candidates["_key"] == published["_p_PaymentDateKey"])
            & candidates["PaymentAmount"].eqNullSafe(published["_p_PaymentAmount"]))
    late = candidates.join(published, cond, "left_anti")
    return (late.groupBy(F.year("PaymentDate").cast("int").alias("Year"),
                         F.month("PaymentDate").cast("int").alias("Month"))
            .agg(M.row_count().alias("late_count"), M.money_sum("PaymentAmount").alias("amount")))


def _attribute_text(col: str):
    if col == "DOB":
        return F.date_format(F.col(col), "yyyy-MM-dd")
    if col == "CreatedDate":
        # Formatting functions would go through the session time zone; the text of the value does not.
        text = F.col(col).cast("string")
        return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    return F.col(col)


def customer_change_audit(dim_customer: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per existing customer, each attribute the incoming version will overwrite."""
    old = dim_customer.select("CustomerID", *[_attribute_text(c).alias("_old_" + c) for c in S.CUSTOMER_ATTRIBUTES])
    new = incoming.select("CustomerID", *[_attribute_text(c).alias("_new_" + c) for c in S.CUSTOMER_ATTRIBUTES])
    both = old.join(new, "CustomerID")
    changes = F.filter(F.array(*[
        F.when(~F.col("_old_" + c).eqNullSafe(F.col("_new_" + c)),
               F.struct(F.lit(c).alias("attribute"), F.col("_old_" + c).alias("old_value"),
                        F.col("_new_" + c).alias("new_value")))
        for c in S.CUSTOMER_ATTRIBUTES]), lambda x: x.isNotNull())
    return (both.select("CustomerID", F.explode(changes).alias("c"))
            .select("CustomerID", "c.attribute", "c.old_value", "c.new_value"))


def orphan_records(originations: DataFrame, disbursements: DataFrame, dated_loans: DataFrame,
                   dated_payments: DataFrame, fact_loan: DataFrame) -> DataFrame:
    """Disbursements and payments whose loan is unknown.

    Disbursements are unknown when neither the deduplicated originations nor the
    published loans hold their LoanID; payments when neither the published nor
    the newly dated loans do. Payments are counted per loan before the anti join.
    """
    published = fact_loan.select("LoanID")
    disb = (disbursements.join(originations.select("LoanID"), "LoanID", "left_anti")
            .join(published, "LoanID", "left_anti")
            .groupBy("LoanID").agg(M.row_count().alias("record_count"),
                                   M.money_sum("DisbursedAmount").alias("amount"))
            .select(F.lit("disbursement").alias("feed"), "LoanID", "record_count", "amount"))
    known = published.unionByName(dated_loans.select("LoanID"))
    pay = (dated_payments.groupBy("LoanID").agg(M.row_count().alias("record_count"),
                                                M.money_sum("PaymentAmount").alias("amount"))
           .join(known, "LoanID", "left_anti")
           .select(F.lit("repayment").alias("feed"), "LoanID", "record_count", "amount"))
    return disb.unionByName(pay)
