"""Named jobs over a folder of tables, one function per job.

Every function takes a Spark session and the folder holding the tables
(``customer_source``, ``origination_source``, ``disbursement_file``,
``repayment_file``, ``run_events``, ``warehouse_customer``, ``warehouse_loan``,
``warehouse_repayment``, each ``<name>.parquet``) and returns a DataFrame.
Jobs that land or publish tables write below the session's shared work folder
(``spark.checkpoint.dir``), in a fresh folder per run, and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark import schemas as S
from lendspark import streaming
from lendspark.operators.calendar import build_calendar
from lendspark.plans import (dedup, history, jobs, loans, model, quality, repair, reports,
                             staging, status)
from lendspark.session import new_run_dir, work_root
from lendspark.sources import files_identity, read_table, table_path


class Tables:
    """Lazily built inputs shared by the jobs of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._staging_root: str | None = None
        self._landed: set[str] = set()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def source(self, feed: str) -> DataFrame:
        df = self.table(S.SOURCES[feed])
        if feed == "customer":
            # The declared schema would show a missing column as NULLs; such an extract gets the load time.
            own = self.spark.read.parquet(table_path(self.folder, S.SOURCES[feed])).columns
            if "createddate" not in {c.lower() for c in own}:
                return staging.fill_created_date(df.drop("CreatedDate"), dt.datetime.now())
        return df

    def sources(self) -> dict[str, DataFrame]:
        return {feed: self.source(feed) for feed in S.FEEDS}

    def staged(self, feed: str) -> DataFrame:
        """Staged rows of a feed.

        Text feeds are landed once (parsed and written in one pass, as the
        ingest does) and read back, so every later use reads typed files
        instead of parsing the text again.
        """
        if feed not in staging.TEXT_FEEDS:
            return staging.stage(self.source(feed), feed)
        if self._staging_root is None:
            self._staging_root = new_run_dir(self.spark, "staging")
        if feed not in self._landed:
            staging.land(staging.classify(self.source(feed), feed), feed, self._staging_root)
            self._landed.add(feed)
        return staging.staging_table(self.spark, self._staging_root, feed)

    def all_staged(self) -> dict[str, DataFrame]:
        return {feed: self.staged(feed) for feed in S.FEEDS}

    def deduped(self, feed: str) -> DataFrame:
        return dedup.dedup(self.staged(feed), feed)

    def calendar(self) -> DataFrame:
        return build_calendar(self.spark, S.CALENDAR_START, S.CALENDAR_END)

    def attached(self) -> DataFrame:
        return loans.attach_disbursement(self.deduped("origination"), self.deduped("disbursement"))

    def dated_loans(self) -> DataFrame:
        return loans.loan_date_keys(self.attached(), self.calendar())

    def dated_payments(self) -> DataFrame:
        return loans.dated_payments(self.deduped("repayment"), self.calendar())

    def warehouse(self) -> dict[str, DataFrame]:
        return {"dim_customer": self.table("warehouse_customer"),
                "fact_loan": self.table("warehouse_loan"),
                "fact_repayment": self.table("warehouse_repayment")}

    @property
    def fact_loan(self) -> DataFrame:
        return self.table("warehouse_loan")

    @property
    def fact_repayment(self) -> DataFrame:
        return self.table("warehouse_repayment")

    @property
    def dim_customer(self) -> DataFrame:
        return self.table("warehouse_customer")


# ------------------------------------------------------------------- staging
def _stage_and_land(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    t = Tables(spark, folder)
    root = new_run_dir(spark, "staging")
    staging.land(staging.classify(t.source(feed), feed), feed, root)
    return staging.staging_table(spark, root, feed)


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer extract landed as the typed staging table (rejects quarantined)."""
    return _stage_and_land(spark, folder, "customer")


def stage_originations(spark: SparkSession, folder: str) -> DataFrame:
    """Origination extract landed as the typed staging table (rejects quarantined)."""
    return _stage_and_land(spark, folder, "origination")


def stage_disbursements(spark: SparkSession, folder: str) -> DataFrame:
    """Disbursement text feed parsed into the typed staging table (rejects quarantined)."""
    return _stage_and_land(spark, folder, "disbursement")


def stage_repayments(spark: SparkSession, folder: str) -> DataFrame:
    """Repayment text feed parsed into the typed staging table (rejects quarantined)."""
    return _stage_and_land(spark, folder, "repayment")


def reprocess_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected disbursements and payments that return to staging once their amount, date or status is rewritten."""
    t = Tables(spark, folder)
    root = new_run_dir(spark, "staging")
    parts = []
    for feed, date, amount in (("disbursement", "DisbursementDate", "DisbursedAmount"), ("repayment", "PaymentDate", "PaymentAmount")):
        staging.land(staging.classify(t.source(feed), feed), feed, root)
        rows = staging.reprocess_quarantine(spark, root, feed)
        status = F.col("PaymentStatus") if feed == "repayment" else F.lit(None).cast("string")
        parts.append(rows.select(F.lit(feed).alias("feed"), F.col(S.RECORD_ID[feed]).alias("record_id"), "LoanID", "CustomerID",
                                 F.col(date).alias("record_date"), F.col(amount).alias("amount"), status.alias("PaymentStatus")))
    return parts[0].unionByName(parts[1])


def verify_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each staging table and whether it is empty."""
    return quality.verify_staging(Tables(spark, folder).all_staged())


def feed_column_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows breaking each staging column rule, per feed, column and rule."""
    t = Tables(spark, folder)
    parts = [staging.feed_column_violations(t.source(feed), feed) for feed in S.FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------- dedup
def dedup_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Latest staged version of each customer."""
    return Tables(spark, folder).deduped("customer")


def dedup_originations(spark: SparkSession, folder: str) -> DataFrame:
    """Latest staged origination record of each loan."""
    return Tables(spark, folder).deduped("origination")


def dedup_disbursements(spark: SparkSession, folder: str) -> DataFrame:
    """Latest staged disbursement record of each loan."""
    return Tables(spark, folder).deduped("disbursement")


def dedup_repayments(spark: SparkSession, folder: str) -> DataFrame:
    """One staged record per payment (loan, customer, day, amount)."""
    return Tables(spark, folder).deduped("repayment")


def dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Staged, kept and discarded rows, multi-version keys and exact repeats per feed."""
    return dedup.dedup_audit(Tables(spark, folder).all_staged())


def customer_version_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose newest versions tie on CreatedDate but differ."""
    return dedup.customer_version_ties(Tables(spark, folder).staged("customer"))


# --------------------------------------------------------------------- loans
def attach_disbursement(spark: SparkSession, folder: str) -> DataFrame:
    """Each loan's latest origination with its latest disbursement."""
    return Tables(spark, folder).attached()


def derive_loan_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Origination and maturity date of each loan."""
    return loans.derive_loan_dates(Tables(spark, folder).attached())


def loan_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Loans the calendar dates, with their three date keys."""
    return Tables(spark, folder).dated_loans()


def records_outside_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Loans and payments the calendar drops or leaves without a key."""
    t = Tables(spark, folder)
    return loans.records_outside_calendar(t.attached(), t.deduped("repayment"), t.calendar())


def pending_loans_disbursed(spark: SparkSession, folder: str) -> DataFrame:
    """Loans not approved but carrying a disbursement."""
    return loans.pending_loans_disbursed(Tables(spark, folder).attached())


def orphan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Disbursements and payments whose loan is unknown."""
    t = Tables(spark, folder)
    return quality.orphan_records(t.deduped("origination"), t.deduped("disbursement"), t.dated_loans(),
                                  t.dated_payments(), t.fact_loan)


def payment_component_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose parts do not add up to the amount."""
    return quality.payment_component_mismatch(Tables(spark, folder).deduped("repayment"))


def restated_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Loan-days with payments restated at a different amount."""
    return quality.restated_payments(Tables(spark, folder).deduped("repayment"))


def late_arriving_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments dated before the previous load that reached the feed only afterwards."""
    t = Tables(spark, folder)
    return quality.late_arriving_payments(t.deduped("repayment"), t.fact_repayment)


def customer_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Attributes the incoming customer versions will overwrite."""
    t = Tables(spark, folder)
    return quality.customer_change_audit(t.dim_customer, t.deduped("customer"))


# -------------------------------------------------------------------- status
def first_load_loan_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each dated loan refreshed from its dated payments, as a first load would."""
    t = Tables(spark, folder)
    return status.first_load_loan_status(t.dated_loans(), t.dated_payments())


def loan_status_lenient_collation(spark: SparkSession, folder: str) -> DataFrame:
    """First-load status with payment statuses matched ignoring case and trailing blanks."""
    t = Tables(spark, folder)
    return status.first_load_loan_status(t.dated_loans(), t.dated_payments(), lenient=True).select(
        "LoanID", "Status", "DefaultFlag")


def repayment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-loan payment totals and late and missed counts over the repayment fact."""
    return status.repayment_totals(Tables(spark, folder).fact_repayment)


def refresh_loan_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every published loan with balance, status and default flag recomputed."""
    t = Tables(spark, folder)
    return status.refresh_loan_status(t.fact_loan, t.fact_repayment)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per (published status, refreshed status)."""
    t = Tables(spark, folder)
    return status.status_transitions(t.fact_loan, t.fact_repayment)


# --------------------------------------------------------------------- loads
def _stored(df: DataFrame, label: str) -> DataFrame:
    """The source of a load, written once: the checks, the numbering of new keys and the merge all read it."""
    return _write_and_read(df.sparkSession, df, label, df.schema)


def _write_and_read(spark: SparkSession, df: DataFrame, label: str, schema) -> DataFrame:
    path = new_run_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


# ---------------------------------------------------------------------- jobs
def _fact_loan_of(spark: SparkSession, version_dir: str | None) -> DataFrame:
    if version_dir is None:
        return spark.createDataFrame([], S.FACT_LOAN)
    return jobs.read_version(spark, version_dir)["fact_loan"]


def preview_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that today's load would insert, update and leave alone in each table; nothing is published."""
    t = Tables(spark, folder)
    published = t.warehouse()
    following = jobs.build_warehouse(spark, t.all_staged(), published, new_run_dir(spark, "preview"))
    return jobs.warehouse_changes(published, following)


def compare_with_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Loans that differ between the warehouse grown by daily loads and one rebuilt from today's feeds."""
    t = Tables(spark, folder)
    return repair.compare_with_rebuild(spark, t.all_staged(), t.warehouse(), new_run_dir(spark, "rebuild"))


def _feeds(t: Tables) -> str:
    """Identifies the feed files of a folder, so that a resumed run finds the staging landed from them."""
    return files_identity(t.spark, [table_path(t.folder, name) for name in S.SOURCES.values()])


def _daily_staging(spark: SparkSession) -> str:
    return f"{work_root(spark)}/daily-staging"


# ------------------------------------------------------------------- checks
def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values of warehouse keys and staged record ids."""
    t = Tables(spark, folder)
    return quality.check_unique_keys([
        ("warehouse_customer", "DimCustomerKey", t.dim_customer),
        ("warehouse_customer", "CustomerID", t.dim_customer),
        ("warehouse_loan", "LoanKey", t.fact_loan),
        ("warehouse_loan", "LoanID", t.fact_loan),
        ("warehouse_repayment", "RepaymentKey", t.fact_repayment),
        ("origination_source", "LoanOriginationID", t.staged("origination")),
        ("disbursement_file", "DisbursementID", t.staged("disbursement")),
        ("repayment_file", "RepaymentID", t.staged("repayment")),
    ])


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Published child values without a parent, for the warehouse's relationships."""
    t = Tables(spark, folder)
    rels = quality.warehouse_relationships(t.dim_customer, t.fact_loan, t.fact_repayment, t.calendar(),
                                           names={"fact_loan": "warehouse_loan",
                                                  "fact_repayment": "warehouse_repayment"})
    return quality.check_foreign_keys(rels)


def check_warehouse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the published warehouse that break each required-column and text-length rule."""
    return quality.check_warehouse_columns(**Tables(spark, folder).warehouse(), names=S.PUBLISHED)


def verify_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The post-load checklist over the published warehouse."""
    t = Tables(spark, folder)
    return quality.verify_warehouse(spark, t.dim_customer, t.fact_loan, t.fact_repayment)


# ------------------------------------------------------------------ reports
def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of a customer with its period of validity."""
    return history.customer_history(Tables(spark, folder).staged("customer"))


def loan_customer_at_origination(spark: SparkSession, folder: str) -> DataFrame:
    """Each published loan with its customer's name and address as they were when it was originated."""
    return history.loan_customer_at_origination(Tables(spark, folder).fact_loan, customer_history(spark, folder))


def portfolio_period_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Loan amounts and defaults for every date role, period length and breakdown."""
    return reports.portfolio_period_cube(Tables(spark, folder).fact_loan)


def month_end_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """The portfolio as it stood at each month end."""
    t = Tables(spark, folder)
    return history.month_end_portfolio(spark, t.fact_loan, t.fact_repayment)


def default_onset(spark: SparkSession, folder: str) -> DataFrame:
    """When each loan first fell into default, what it owed then, and when that ended."""
    t = Tables(spark, folder)
    return history.default_onset(t.fact_loan, t.fact_repayment)


def vintage_repayment_curves(spark: SparkSession, folder: str) -> DataFrame:
    """How fast the loans of each origination quarter pay back."""
    t = Tables(spark, folder)
    return history.vintage_repayment_curves(t.fact_loan, t.fact_repayment)


def portfolio_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Approved, disbursed, collected and outstanding over the loan fact."""
    return reports.portfolio_totals(Tables(spark, folder).fact_loan)


def default_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Loans in default and the default rate."""
    return reports.default_summary(Tables(spark, folder).fact_loan)


def default_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate by origination month."""
    return reports.default_trend(Tables(spark, folder).fact_loan)


def origination_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Loans and amounts by origination month."""
    return reports.origination_trend(Tables(spark, folder).fact_loan)


def repayment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and collected amounts by payment month."""
    return reports.repayment_trend(Tables(spark, folder).fact_repayment)


def period_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Loan amounts by disbursement quarter."""
    return reports.period_slice(Tables(spark, folder).fact_loan, "disbursement", "quarter")


def breakdown_by_loan_type(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio measures by loan type."""
    return reports.breakdown_by_loan_type(Tables(spark, folder).fact_loan)


def breakdown_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio measures by origination channel."""
    return reports.breakdown_by_channel(Tables(spark, folder).fact_loan)


def breakdown_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio measures by loan status."""
    return reports.breakdown_by_status(Tables(spark, folder).fact_loan)


def breakdown_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio measures per customer, with the name."""
    t = Tables(spark, folder)
    return reports.breakdown_by_customer(t.fact_loan, t.dim_customer)


def segment_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Loan type and channel segments ranked by performance."""
    return reports.segment_ranking(Tables(spark, folder).fact_loan)


def vintage_default_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate by origination quarter and loan type."""
    return reports.vintage_default_rates(Tables(spark, folder).fact_loan)


def repayment_by_loan_type(spark: SparkSession, folder: str) -> DataFrame:
    """Collections, interest and fees by loan type."""
    t = Tables(spark, folder)
    return reports.repayment_by_loan_type(t.fact_repayment, t.fact_loan)


def repayment_star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment with calendar month, loan attributes and customer name."""
    t = Tables(spark, folder)
    return reports.repayment_star_join(t.fact_repayment, t.fact_loan, t.dim_customer)


def loan_star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every published loan with its origination calendar attributes and customer name."""
    t = Tables(spark, folder)
    return reports.loan_star_join(t.fact_loan, t.dim_customer, t.calendar(), "origination")


def collections_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Delinquent loans and balances by months since their last payment."""
    t = Tables(spark, folder)
    return reports.collections_aging(t.fact_loan, t.fact_repayment)


def payment_cadence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Loans whose monthly payments skip months before maturity, with the missing months counted."""
    t = Tables(spark, folder)
    return reports.payment_cadence_gaps(t.fact_loan, t.fact_repayment)


def customer_exposure_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Outstanding principal by customer country and loan type, with the largest customer's share."""
    t = Tables(spark, folder)
    return reports.customer_exposure_by_segment(t.fact_loan, t.dim_customer)


def top_customers_by_outstanding(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty customers with the largest outstanding principal."""
    t = Tables(spark, folder)
    return reports.top_customers_by_outstanding(t.fact_loan, t.dim_customer)


def collections_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Delinquent loans with contact details, balance and payment record."""
    t = Tables(spark, folder)
    return reports.collections_worklist(t.fact_loan, t.fact_repayment, t.dim_customer)


def payment_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each payment status per payment month."""
    return reports.payment_status_mix(Tables(spark, folder).fact_repayment)


def approx_paying_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct paying customers per payment month."""
    return reports.approx_paying_customers_by_month(Tables(spark, folder).fact_repayment)


def loan_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of approved amounts per loan type."""
    return reports.loan_amount_quantiles(Tables(spark, folder).fact_loan)


def repaid_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Collected amounts on loans against the payment fact."""
    t = Tables(spark, folder)
    return reports.repaid_reconciliation(t.fact_loan, t.fact_repayment)


def first_load_breakdown_by_loan_type(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio measures by loan type of a first load straight from the feeds.

    Answers "how much have we approved, disbursed and collected, and what is in
    default?" without a published warehouse: feeds are staged, deduplicated,
    dated and refreshed from their payments, then broken down by loan type.
    """
    t = Tables(spark, folder)
    first = status.first_load_loan_status(t.dated_loans(), t.dated_payments())
    return reports.breakdown_by_loan_type(first)


# ----------------------------------------------------------------- streaming
def _stream_of(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    return streaming.read_feed_stream(spark, table_path(folder, name), schema)


def stream_repayment_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Repayment records staged continuously; the staged rows once the stream is drained."""
    work = new_run_dir(spark, "stream-staging")
    query = streaming.stage_repayment_stream(_stream_of(spark, folder, S.SOURCES["repayment"], S.REPAYMENT_FEED),
                                             f"{work}/sink", f"{work}/checkpoint")
    query.awaitTermination()
    return streaming.staged_from_sink(spark, f"{work}/sink")


def _repayment_fact_stream(spark: SparkSession, folder: str, with_balances: bool):
    t = Tables(spark, folder)
    work = new_run_dir(spark, "stream-fact")
    merger = streaming.RepaymentFactMerger(spark, t.fact_repayment, f"{work}/state", t.calendar(),
                                           loans=t.fact_loan if with_balances else None)
    query = streaming.repayment_fact_stream(_stream_of(spark, folder, S.SOURCES["repayment"], S.REPAYMENT_FEED),
                                            merger, f"{work}/checkpoint")
    query.awaitTermination()
    return t, merger


def stream_repayments_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The repayment fact kept current from the repayment stream; its state once drained."""
    _, merger = _repayment_fact_stream(spark, folder, with_balances=False)
    return merger.fact()


def stream_loan_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Loan balances, status and default flag kept current as payments stream in."""
    _, merger = _repayment_fact_stream(spark, folder, with_balances=True)
    return merger.balances().select("LoanID", "TotalPaidAmount", "OutstandingPrincipal", "Status", "DefaultFlag")


def stream_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Run states tracked live from the run event stream."""
    work = new_run_dir(spark, "stream-runs")
    writer = streaming.RunStatusWriter(f"{work}/runs")
    query = streaming.run_status_stream(_stream_of(spark, folder, "run_events", S.RUN_EVENTS), writer,
                                        f"{work}/checkpoint")
    query.awaitTermination()
    return writer.latest(spark)


# --------------------------------------------------------------------- model
def default_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Active loans scored by a model of the default flag trained on all disbursed loans."""
    t = Tables(spark, folder)
    return model.default_propensity(t.fact_loan, t.fact_repayment)
