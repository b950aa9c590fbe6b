"""End-to-end jobs: ingest to staging, transform to the warehouse, and the daily run.

Publishing is copy-on-write. A transform writes every table of the next
warehouse into a new version folder, checks keys and relationships on what it
wrote, and only then appends the version to the warehouse's publication log.
Readers always take the latest published version, so a failure at any step
leaves the previous warehouse readable and unchanged, and a table is never
overwritten while it is being read. Each run records Started and Completed or
Failed events in the run log.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark import schemas as S
from lendspark.operators.calendar import extend_calendar
from lendspark.plans import dedup, loads, loans, staging
from lendspark.plans.quality import (check_foreign_keys, check_unique_keys, check_warehouse_columns,
                                     warehouse_relationships)
from lendspark.plans.runs import RunLog, one_row, run_step
from lendspark.plans.status import refresh_loan_status

MASTER, INGEST, TRANSFORM = "daily_master", "ingest_staging", "transform_warehouse"
PUBLICATIONS = S.struct(("version", S.StringType()), ("path", S.StringType()),
                        ("published_at", S.TimestampNTZType()))


# ------------------------------------------------------------------ warehouse
def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


TABLE_SCHEMAS = {"dim_date": S.DIM_DATE, "dim_customer": S.DIM_CUSTOMER,
                 "fact_loan": S.FACT_LOAN, "fact_repayment": S.FACT_REPAYMENT}


def read_version(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The four tables of one warehouse version folder."""
    return {name: _read(spark, f"{path}/{name}", schema) for name, schema in TABLE_SCHEMAS.items()}


def published_version(spark: SparkSession, warehouse_root: str) -> str | None:
    """Folder of the latest published version, or None before the first publication."""
    try:
        log = _read(spark, f"{warehouse_root}/publications", PUBLICATIONS)
        row = log.orderBy(F.col("published_at").desc(), F.col("version").desc()).select("path").first()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return row["path"] if row else None


def current_warehouse(spark: SparkSession, warehouse_root: str,
                      initial: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The latest published warehouse, else ``initial`` (the warehouse delivered to the job)."""
    path = published_version(spark, warehouse_root)
    if path is not None:
        return read_version(spark, path)
    return dict(initial or {})


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Expose warehouse tables to SQL as temporary views under their table names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def publish(spark: SparkSession, warehouse_root: str, version: str, path: str) -> None:
    """Make a fully written and checked version the current warehouse."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    one_row(spark, PUBLICATIONS, version, path, now).write.mode("append").parquet(f"{warehouse_root}/publications")


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def side_by_side(*steps: Callable[[], object]) -> list:
    """Run independent Spark jobs at the same time; returns their results in order.

    All of them end before a failure is raised.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [r.result() for r in running]


# -------------------------------------------------------------------- ingest
def ingest(spark: SparkSession, sources: Mapping[str, DataFrame], staging_root: str,
           run_log: RunLog | None = None, load_ts: dt.datetime | None = None) -> DataFrame:
    """Land the four feeds in staging; returns staged and rejected rows per table."""
    def work():
        def land(feed: str) -> None:
            df = sources[feed]
            if feed == "customer":
                df = staging.fill_created_date(df, load_ts or dt.datetime.now())
            staging.land(staging.classify(df, feed), feed, staging_root)
        side_by_side(*[lambda feed=feed: land(feed) for feed in S.FEEDS])
        # One job counts all four landed tables (a handful of rows to the driver).
        counts = [staging.landed_counts(spark, staging_root, feed) for feed in S.FEEDS]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return spark.createDataFrame(out.collect(), out.schema)
    return run_step(run_log, INGEST, work)


def ingest_extracts(spark: SparkSession, sources: Mapping[str, DataFrame], staging_root: str, first: dt.date,
                    append: bool, run_log: RunLog | None = None) -> None:
    """Land daily extracts of the four feeds, which ``CreatedDate`` tells apart.

    The extract of ``first`` holds everything up to that day and rows without a
    readable ``CreatedDate``; it replaces the staging tables. With ``append`` all later extracts are added.
    """
    def land(feed: str) -> None:
        day = F.greatest(F.coalesce(F.to_date("CreatedDate"), F.lit(first)), F.lit(first))
        rows = staging.classify(sources[feed], feed).withColumn("extract_date", day)
        chosen = F.col("extract_date") > F.lit(first) if append else F.col("extract_date") == F.lit(first)
        staging.land_extracts(rows.where(chosen), feed, staging_root, append)
    run_step(run_log, INGEST, lambda: side_by_side(*[lambda feed=feed: land(feed) for feed in S.FEEDS]))


def staged_tables(spark: SparkSession, staging_root: str) -> dict[str, DataFrame]:
    return {feed: staging.staging_table(spark, staging_root, feed) for feed in S.FEEDS}


def staging_complete(spark: SparkSession, staging_root: str) -> bool:
    """True when all four staging tables exist under ``staging_root``."""
    try:
        for feed in S.FEEDS:
            staging.staging_table(spark, staging_root, feed).limit(0).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise
    return True


# ----------------------------------------------------------------- transform
def build_warehouse(spark: SparkSession, staged: Mapping[str, DataFrame], previous: Mapping[str, DataFrame],
                    out_dir: str, start=S.CALENDAR_START, end=S.CALENDAR_END,
                    null_safe: bool = False) -> dict[str, DataFrame]:
    """Write the next warehouse into ``out_dir`` and check it; nothing is published here.

    The deduplicated and dated feeds are written once, because the checks, the
    numbering of new keys and the merge of a load all read them. A load whose
    loans or payments name an unknown customer stops before any large table is written.
    """
    calendar = extend_calendar(spark, previous.get("dim_date"), start, end)

    def incoming(df: DataFrame, name: str) -> DataFrame:
        _write(df, f"{out_dir}/incoming/{name}")
        return _read(spark, f"{out_dir}/incoming/{name}", df.schema)

    attached = loans.attach_disbursement(dedup.dedup_originations(staged["origination"]),
                                         dedup.dedup_disbursements(staged["disbursement"]))
    customers, dated_loans, payments = side_by_side(
        lambda: incoming(dedup.dedup_customers(staged["customer"]), "customer"),
        lambda: incoming(loans.loan_date_keys(attached, calendar), "loan"),
        lambda: incoming(loans.dated_payments(dedup.dedup_repayments(staged["repayment"]), calendar), "repayment"))
    known = previous["dim_customer"].select("CustomerID").unionByName(customers.select("CustomerID"))
    loads.require_customers({"loans": dated_loans, "payments": payments}, known)
    return load_warehouse(spark, previous, out_dir, customers, dated_loans, payments, start, end, null_safe)


def load_warehouse(spark: SparkSession, previous: Mapping[str, DataFrame], out_dir: str, customers: DataFrame,
                   loans: DataFrame, payments: DataFrame, start=S.CALENDAR_START, end=S.CALENDAR_END,
                   null_safe: bool = False) -> dict[str, DataFrame]:
    """Merge deduplicated, dated records into the previous warehouse, below ``out_dir``, and check the result.

    Each table is written once into the unpublished version folder and read
    back, so the loan refresh and the checks run on exactly what would be
    published. A failed check raises before publication, so readers never see
    the version. Tables that do not depend on each other are written at the same time.
    """
    def table(df: DataFrame, name: str) -> DataFrame:
        _write(df, f"{out_dir}/{name}")
        return _read(spark, f"{out_dir}/{name}", TABLE_SCHEMAS[name])

    dim_date, dim_customer, fact_repayment, loaded = side_by_side(
        lambda: table(extend_calendar(spark, previous.get("dim_date"), start, end), "dim_date"),
        lambda: table(loads.load_dim_customer(previous["dim_customer"], customers), "dim_customer"),
        lambda: table(loads.load_fact_repayment(previous["fact_repayment"], payments, null_safe=null_safe),
                      "fact_repayment"),
        lambda: loads.load_fact_loan(previous["fact_loan"], loans))
    fact_loan = table(refresh_loan_status(loaded, fact_repayment), "fact_loan")
    tables = {"dim_date": dim_date, "dim_customer": dim_customer,
              "fact_loan": fact_loan, "fact_repayment": fact_repayment}
    side_by_side(lambda: _write(loads.unknown_loan_payments(fact_repayment, fact_loan), f"{out_dir}/unknown_loan_payments"),
                 lambda: check_warehouse(tables))
    return tables


def load_changes(spark: SparkSession, previous_dir: str, out_dir: str, customers: DataFrame, loans: DataFrame,
                 payments: DataFrame) -> None:
    """``load_warehouse`` for the few records that changed since the version in ``previous_dir`` was loaded.

    That version holds all other records, so merging them again would change
    nothing. Balance and status are worked out again for the loans that have a
    changed record or payment. Every table is written whole. Valid records merged
    into a checked warehouse leave it valid, so the whole isn't checked again.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        _write(df, f"{out_dir}/{name}")
        return _read(spark, f"{out_dir}/{name}", df.schema)

    previous = read_version(spark, previous_dir)
    customers, loans, payments = side_by_side(*[
        lambda name=name, df=df: stored(df, f"incoming/{name}")
        for name, df in (("customer", customers), ("loan", loans), ("repayment", payments))])

    def merged(load: Callable[..., DataFrame], name: str, changes: DataFrame, keys: Sequence[str], key_col: str) -> DataFrame:
        return loads.merge_changes(load, previous[name], changes, keys, key_col, lambda df: stored(df, f"matched/{name}"))

    _, _, fact_repayment, loaded = side_by_side(
        lambda: stored(previous["dim_date"], "dim_date"),
        lambda: stored(merged(loads.load_dim_customer, "dim_customer", customers, ["CustomerID"], "DimCustomerKey"), "dim_customer"),
        lambda: stored(merged(loads.load_fact_repayment, "fact_repayment", payments, S.PAYMENT_KEY, "RepaymentKey"), "fact_repayment"),
        lambda: merged(loads.load_fact_loan, "fact_loan", loans, ["LoanID"], "LoanKey"))
    paid = payments.select("LoanID").distinct()
    touched = stored(loans.select("LoanID").union(paid).distinct(), "touched_loans")
    refreshed = refresh_loan_status(loaded.join(touched, "LoanID", "left_semi").select(*S.FACT_LOAN.fieldNames()),
                                    fact_repayment.join(touched, "LoanID", "left_semi"))
    fact_loan = stored(loaded.join(touched, "LoanID", "left_anti").unionByName(refreshed).select(*S.FACT_LOAN.fieldNames()), "fact_loan")
    # Only loans that were unknown before, or are paid for the first time, can be unknown now.
    before = spark.read.schema(S.FACT_REPAYMENT).parquet(f"{previous_dir}/unknown_loan_payments").select("LoanID")
    unknown = stored(loads.unknown_loan_payments(before.union(paid).distinct(), fact_loan), "unknown_loans")
    _write(fact_repayment.join(unknown, "LoanID", "left_semi"), f"{out_dir}/unknown_loan_payments")


def warehouse_violations(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """``(what, value)`` of each broken rule: repeated keys, missing enforced parents, required columns and text lengths.

    One DataFrame for each rule, so that they can run at the same time.
    """
    keys = [("dim_date", "DateKey"), ("dim_customer", "DimCustomerKey"), ("dim_customer", "CustomerID"),
            ("fact_loan", "LoanKey"), ("fact_loan", "LoanID"), ("fact_repayment", "RepaymentKey")]
    repeated = [check_unique_keys([(table, column, tables[table])]).select(
        F.concat_ws(".", "table_name", "column_name").alias("what"), F.col("key_value").alias("value"))
        for table, column in keys]
    orphans = [check_foreign_keys([r]).select(
        F.concat_ws(".", "child_table", "child_column").alias("what"), F.col("child_value").alias("value"))
        for r in warehouse_relationships(tables["dim_customer"], tables["fact_loan"], tables["fact_repayment"],
                                         tables["dim_date"]) if r[5]]
    columns = check_warehouse_columns(tables["dim_customer"], tables["fact_loan"], tables["fact_repayment"])
    return [*repeated, *orphans, columns.where("not passed").select(
        F.concat_ws(".", "table_name", "column_name").alias("what"), F.col("rule").alias("value"))]


def check_warehouse(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``LoadCheckError`` when a rule of the warehouse is broken, naming the first few values."""
    checks = [lambda rule=rule: rule.limit(10).collect() for rule in warehouse_violations(tables)]
    found = [row for rows in side_by_side(*checks) for row in rows]
    if found:
        detail = ", ".join(f"{r['what']}={r['value']}" for r in found)
        raise loads.LoadCheckError(f"warehouse checks failed: {detail}")


#: The column that identifies a row of each table from one version to the next.
ROW_KEYS = {"dim_customer": "CustomerID", "fact_loan": "LoanID", "fact_repayment": "RepaymentKey"}


def warehouse_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Rows inserted, updated and unchanged between two versions, per table; loads delete nothing."""
    parts = []
    for table, key in ROW_KEYS.items():
        columns = TABLE_SCHEMAS[table].fieldNames()
        before = old[table].select(F.col(key).alias("_key"), F.struct(*columns).alias("_before"))
        after = new[table].select(F.col(key).alias("_key"), F.struct(*columns).alias("_after"))
        same = F.col("_after").eqNullSafe(F.col("_before"))
        counts = {"inserted": F.col("_before").isNull(), "updated": F.col("_before").isNotNull() & ~same, "unchanged": same}
        parts.append(after.join(before, "_key", "left").agg(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(change).alias("change"),
                     F.count_if(which).cast("bigint").alias("row_count")) for change, which in counts.items()]).alias("c"))
            .select(F.inline("c")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def transform(spark: SparkSession, staged: Mapping[str, DataFrame], warehouse_root: str,
              initial: Mapping[str, DataFrame] | None = None, run_log: RunLog | None = None,
              start=S.CALENDAR_START, end=S.CALENDAR_END, null_safe: bool = False) -> str:
    """Load staging into a new warehouse version and publish it; returns its folder.

    Starts from the latest published version under ``warehouse_root`` (or
    ``initial`` before the first publication). Can be rerun on the same staging.
    """
    return publish_next(spark, warehouse_root, initial, run_log, lambda previous, out_dir: build_warehouse(
        spark, staged, previous, out_dir, start, end, null_safe))


def publish_next(spark: SparkSession, warehouse_root: str, initial: Mapping[str, DataFrame] | None,
                 run_log: RunLog | None, build: Callable[[dict[str, DataFrame], str], object]) -> str:
    """Let ``build(previous tables, folder)`` write the next version, then publish it; returns its folder."""
    def work():
        previous = current_warehouse(spark, warehouse_root, initial)
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        out_dir = f"{warehouse_root}/versions/{version}"
        build(previous, out_dir)
        publish(spark, warehouse_root, version, out_dir)
        return out_dir
    return run_step(run_log, TRANSFORM, work)


# --------------------------------------------------------------------- daily
LANDINGS = S.struct(("feeds", S.StringType()), ("path", S.StringType()), ("completed_at", S.TimestampNTZType()))


def completed_staging(spark: SparkSession, staging_root: str, feeds: str) -> str | None:
    """Folder of the latest complete staging landed from these feeds, or None."""
    try:
        row = (_read(spark, f"{staging_root}/completed", LANDINGS).where(F.col("feeds") == feeds)
               .orderBy(F.col("completed_at").desc(), "path").select("path").first())
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return row["path"] if row and staging_complete(spark, row["path"]) else None


def land_daily(spark: SparkSession, sources: Mapping[str, DataFrame], staging_root: str, feeds: str,
               run_log: RunLog | None = None, load_ts: dt.datetime | None = None) -> str:
    """Ingest into a new folder below ``staging_root`` and record it as complete; returns the folder.

    ``feeds`` identifies the files that the sources come from, see ``sources.files_identity``.
    """
    path = f"{staging_root}/{uuid.uuid4().hex}"
    ingest(spark, sources, path, run_log, load_ts)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    one_row(spark, LANDINGS, feeds, path, now).write.mode("append").parquet(f"{staging_root}/completed")
    return path


def run_daily_etl(spark: SparkSession, sources: Mapping[str, DataFrame], staging_root: str,
                  warehouse_root: str, initial: Mapping[str, DataFrame] | None = None,
                  run_log: RunLog | None = None, load_ts: dt.datetime | None = None, feeds: str = "") -> str:
    """Ingest, then transform only if ingestion succeeded; returns the published folder."""
    def work():
        staged = land_daily(spark, sources, staging_root, feeds, run_log, load_ts)
        return transform(spark, staged_tables(spark, staged), warehouse_root, initial, run_log)
    return run_step(run_log, MASTER, work)


def is_unfinished(run_events: DataFrame) -> bool:
    """Whether the latest daily run (largest LogID) has no Completed event; False without any daily run."""
    latest = (run_events.where(F.col("PipelineName") == MASTER).groupBy("LogID")
              .agg(F.count_if(F.col("RunStatus") == "Completed").alias("completed")).orderBy(F.col("LogID").desc()).first())
    return latest is not None and not latest["completed"]


def resume_daily_etl(spark: SparkSession, run_events: DataFrame, sources: Mapping[str, DataFrame],
                     staging_root: str, warehouse_root: str, initial: Mapping[str, DataFrame] | None = None,
                     run_log: RunLog | None = None, feeds: str = "") -> str | None:
    """Finish an interrupted daily run; returns the published folder, or None if nothing to resume.

    Staging that was landed completely from the same feeds is used again, so that
    only the transform runs; otherwise both phases run. Nothing of the
    interrupted attempt is published, because it never reached publication.
    """
    if not is_unfinished(run_events):
        return None

    def work():
        staged = completed_staging(spark, staging_root, feeds) or land_daily(spark, sources, staging_root, feeds, run_log)
        return transform(spark, staged_tables(spark, staged), warehouse_root, initial, run_log)
    return run_step(run_log, MASTER, work)
