"""Keep the latest staged version of each business record.

Every feed orders versions the same way: the latest ``CreatedDate`` first
(a NULL date ranks below every date), then the highest record id, then every
remaining column in schema order, descending with NULLs last. That final
tie-break makes the order total, so the surviving row never depends on row
order or partitioning, and it is always one of the staged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark import schemas as S
from lendspark.operators.checks import require_keys
from lendspark.operators.dedup import latest_per_key, newest_first


def version_order(df: DataFrame, feed: str):
    leading = ["CreatedDate"] + ([S.RECORD_ID[feed]] if feed in S.RECORD_ID else [])
    return newest_first(df, S.BUSINESS_KEY[feed], leading)


def dedup(df: DataFrame, feed: str) -> DataFrame:
    """The winning version per business key of a staged feed."""
    if feed == "repayment":
        df = payable(df)
    return latest_per_key(df, S.BUSINESS_KEY[feed], version_order(df, feed))


def payable(stg_repayment: DataFrame) -> DataFrame:
    """Staged payments that identify a loan, a customer and a day."""
    return require_keys(stg_repayment, ["LoanID", "CustomerID", "PaymentDate"])


def dedup_customers(stg_customer: DataFrame) -> DataFrame:
    """One row per CustomerID: its latest version."""
    return dedup(stg_customer, "customer")


def dedup_originations(stg_origination: DataFrame) -> DataFrame:
    """One row per LoanID: its latest origination record (status not filtered)."""
    return dedup(stg_origination, "origination")


def dedup_disbursements(stg_disbursement: DataFrame) -> DataFrame:
    """One row per LoanID: its latest disbursement; earlier tranches are not summed."""
    return dedup(stg_disbursement, "disbursement")


def dedup_repayments(stg_repayment: DataFrame) -> DataFrame:
    """One row per payment (loan, customer, day, amount); NULL amounts group together."""
    return dedup(stg_repayment, "repayment")


def dedup_audit(staged: dict[str, DataFrame]) -> DataFrame:
    """Per feed: staged rows, kept rows, discarded rows, keys with several rows, exact repeats.

    Computed as two nested aggregations (distinct rows, then keys), each with
    a partial aggregate before its shuffle.
    """
    parts = []
    for feed in S.FEEDS:
        df = payable(staged[feed]) if feed == "repayment" else staged[feed]
        keys = S.BUSINESS_KEY[feed]
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = rows.groupBy(*keys).agg(F.sum("_n").alias("_rows"), F.sum(F.col("_n") - 1).alias("_repeats"))
        parts.append(per_key.agg(
            F.lit(feed).alias("feed"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("staged_rows"),
            F.count(F.lit(1)).cast("bigint").alias("kept_rows"),
            F.count_if(F.col("_rows") > 1).cast("bigint").alias("multi_version_keys"),
            F.coalesce(F.sum("_repeats"), F.lit(0)).cast("bigint").alias("exact_repeat_rows"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "staged_rows", "kept_rows",
                      (F.col("staged_rows") - F.col("kept_rows")).alias("discarded_rows"),
                      "multi_version_keys", "exact_repeat_rows")


def customer_version_ties(stg_customer: DataFrame) -> DataFrame:
    """Customers whose newest versions share one CreatedDate but differ.

    For each customer the set is its distinct rows with the greatest
    CreatedDate (or its undated rows when none is dated). The winner within the
    set is the row ``dedup_customers`` keeps: since the set shares one date, it
    is the largest row under the attribute tie-break, which ``max`` over a
    struct computes (Spark orders a NULL field below any value, which is
    "descending, NULLs last").
    """
    distinct = stg_customer.distinct()
    newest = distinct.groupBy("CustomerID").agg(F.max("CreatedDate").alias("_newest"))
    in_set = distinct.join(newest, "CustomerID").where(
        F.col("CreatedDate").eqNullSafe(F.col("_newest")))
    attrs = [c for c in S.CUSTOMER_ATTRIBUTES if c != "CreatedDate"]
    return (in_set.groupBy("CustomerID")
            .agg(F.max("_newest").alias("CreatedDate"),
                 F.count(F.lit(1)).cast("bigint").alias("version_count"),
                 F.max(F.struct(*attrs)).alias("_winner"))
            .where(F.col("version_count") >= 2)
            .select("CustomerID", F.col("CreatedDate").cast("timestamp_ntz"), "version_count",
                    F.col("_winner.City").alias("winning_city")))
