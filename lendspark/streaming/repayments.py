"""Structured Streaming versions of the repayment jobs.

* ``stage_repayment_stream`` parses repayment records as files arrive and
  appends staged and quarantined rows through the file sink, whose commit log
  makes every batch land exactly once, also after a restart.
* ``repayment_fact_stream`` keeps the repayment fact current. Spark's state
  store keeps the winning record of every payment key (a streaming ``max``
  over the version order), so a record arriving late with an older
  CreatedDate never displaces the winner. Each micro-batch hands the changed
  winners to ``RepaymentFactMerger``, which appends them to a change log;
  the current fact (and the loan balances) are read through that log.

Batch outputs are written to folders named by batch id and overwritten on a
retry, and a batch is recorded in a commit table only after its outputs are
written, so a restart neither loses nor repeats an upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendspark import schemas as S
from lendspark.operators.calendar import build_calendar, lookup_date_key
from lendspark.operators.keys import assign_surrogate_keys, max_key
from lendspark.plans import staging
from lendspark.plans.dedup import payable
from lendspark.plans.status import refresh_loan_status
from lendspark.session import partitions

# Columns after the payment key that order versions: newest CreatedDate, then
# highest RepaymentID, then the other columns, all descending with NULLs last.
VERSION_FIELDS = ["CreatedDate", "RepaymentID", "PrincipalComponent", "InterestComponent", "LateFee",
                  "PaymentStatus"]
FEED_KEY = ["LoanID", "CustomerID", "PaymentDate", "PaymentAmount"]
COMMITS = S.struct(("batch_id", S.LongType()), ("max_key", S.LongType()), ("snapshot", S.LongType()))
CHANGE_COLUMNS = [*S.FACT_REPAYMENT.fieldNames(), "_matches_initial"]


def read_feed_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a table stored as one Parquet file or as a folder of part files.

    A streaming source takes a folder or a pattern, so the last letter of the
    path becomes a pattern that matches nothing but itself.
    """
    path = path.rstrip("/")
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def stage_repayment_stream(stream: DataFrame, sink_dir: str, checkpoint_dir: str):
    """Start the staging stream; staged and rejected rows land as two partitions of ``sink_dir``."""
    classified = staging.classify(stream, "repayment").withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit(staging.STAGED)).otherwise(F.lit(staging.REJECTED)))
    return (classified.writeStream.format("parquet").partitionBy("outcome")
            .option("checkpointLocation", checkpoint_dir).outputMode("append")
            .trigger(availableNow=True).start(sink_dir))


def staged_from_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Staged rows committed by the staging stream (the sink's log hides partial batches)."""
    return (spark.read.parquet(sink_dir).where(F.col("outcome") == staging.STAGED)
            .select(*[F.col(f.name).cast(f.dataType) for f in S.STG_REPAYMENT.fields]))


def quarantined_from_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    return (spark.read.parquet(sink_dir).where(F.col("outcome") == staging.REJECTED)
            .select(F.lit("repayment").alias("feed"), "reason", "record"))


def winning_versions(stream: DataFrame) -> DataFrame:
    """Per payment key, the winning staged record so far (a stateful streaming aggregate)."""
    staged = payable(staging.staged(staging.classify(stream, "repayment"), "repayment"))
    return staged.groupBy(*FEED_KEY).agg(F.max(F.struct(*VERSION_FIELDS)).alias("_winner"))


class RepaymentFactMerger:
    """``foreachBatch`` handler that merges changed payment winners into the repayment fact.

    A micro-batch's changed winners are first written to
    ``winners/batch_id=<id>`` so the stateful aggregate runs once per batch.
    Each micro-batch appends only what changed: ``changes/batch_id=<id>`` holds
    the batch's changed payments with their winning values, whether they match
    rows of the initial fact, and the RepaymentKey they were inserted under.
    ``commits`` records a batch (and the largest key used so far) after its
    changes are written; uncommitted folders are ignored, and a retried batch
    overwrites its own folder. The current fact is the initial fact updated by
    the latest committed change of every payment, plus the stream's inserted
    payments, so a batch writes in proportion to what it changed, not to the
    size of the fact. With ``loans`` given, the balances of the loans a batch
    touched are written to ``balances/batch_id=<id>``.

    Every ``compact_every`` batches the latest change of every payment is
    written once to ``snapshots/upto=<id>`` and recorded with the commit, so
    later batches read that snapshot plus the few change folders after it
    instead of ranking the whole log again.
    """

    def __init__(self, spark: SparkSession, initial_fact: DataFrame, work_dir: str,
                 dim_date: DataFrame | None = None, loans: DataFrame | None = None, compact_every: int = 16):
        if compact_every < 1:
            raise ValueError("compact_every must be at least 1")
        self.spark = spark
        self.compact_every = compact_every
        self.initial = initial_fact.select(*S.FACT_REPAYMENT.fieldNames())
        self.work_dir = work_dir.rstrip("/")
        self.dim_date = dim_date if dim_date is not None else build_calendar(spark)
        self.loans = loans
        self.initial_max = max_key(self.initial, "RepaymentKey")

    # ---------------------------------------------------------------- state
    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMITS).parquet(f"{self.work_dir}/commits")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def _committed(self, before: int | None = None) -> tuple[int | None, int, int | None]:
        """The last committed batch id (below ``before``), the largest key used so far and the latest snapshot.

        Batches commit in order, so every change folder up to the last
        committed id is complete; a folder above it belongs to the batch being
        (re)tried and is ignored, and so is a snapshot it may have written.
        """
        commits = self._commits()
        if commits is None:
            return None, self.initial_max, None
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        row = commits.agg(F.max("batch_id").alias("b"), F.max("max_key").alias("k"),
                          F.max("snapshot").alias("s")).first()
        if row is None or row["b"] is None:
            return None, self.initial_max, None
        snapshot = None if row["s"] is None else int(row["s"])
        return int(row["b"]), max(self.initial_max, int(row["k"] or 0)), snapshot

    def last_batch(self) -> int | None:
        return self._committed()[0]

    def _changes(self, upto: int | None, snapshot: int | None) -> DataFrame:
        """Changes of batches up to ``upto``: the snapshot's rows, then the folders written after it."""
        schema = S.struct(*[(f.name, f.dataType) for f in S.FACT_REPAYMENT.fields],
                          ("_matches_initial", S.BooleanType()), ("batch_id", S.LongType()))
        if upto is None:
            return self.spark.createDataFrame([], schema)
        after = F.col("batch_id") <= upto
        if snapshot is not None:
            after = after & (F.col("batch_id") > snapshot)
        changes = self.spark.read.schema(schema).parquet(f"{self.work_dir}/changes").where(after)
        if snapshot is None:
            return changes
        kept = (self.spark.read.schema(S.struct(*[(f.name, f.dataType) for f in schema.fields[:-1]]))
                .parquet(f"{self.work_dir}/snapshots/upto={snapshot}")
                .withColumn("batch_id", F.lit(snapshot).cast("bigint")))
        return kept.unionByName(changes)

    def _latest(self, upto: int | None, snapshot: int | None) -> DataFrame:
        changes = self._changes(upto, snapshot)
        latest = F.row_number().over(Window.partitionBy(*S.PAYMENT_KEY).orderBy(F.col("batch_id").desc()))
        return changes.withColumn("_rank", latest).where("_rank = 1").drop("_rank", "batch_id")

    def payments(self) -> DataFrame:
        """The latest change of every payment seen up to the last committed batch."""
        last, _, snapshot = self._committed()
        return self._latest(last, snapshot)

    def fact(self) -> DataFrame:
        """The repayment fact after the last committed batch."""
        return self._fact_from(self.payments())

    def balances(self) -> DataFrame:
        """Every loan's balance, status and default flag over the current fact."""
        if self.loans is None:
            raise ValueError("the merger was built without loans")
        return refresh_loan_status(self.loans, self.fact())

    # ---------------------------------------------------------------- merge
    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        last, top, snapshot = self._committed(before=batch_id)
        seen = self._latest(last, snapshot)

        # Written once and read back: every later step reads the file instead
        # of running the micro-batch (and its state store update) again.
        winners_path = f"{self.work_dir}/winners/batch_id={batch_id}"
        (changed.select(*FEED_KEY, *[F.col("_winner." + c).alias(c) for c in VERSION_FIELDS])
         .write.mode("overwrite").parquet(winners_path))
        winners = self.spark.read.parquet(winners_path)
        dated = lookup_date_key(winners, self.dim_date, "PaymentDate", "PaymentDateKey").where(
            F.col("PaymentDateKey").isNotNull())
        incoming = dated.select(*[c for c in S.FACT_REPAYMENT.fieldNames() if c != "RepaymentKey"])

        key = S.PAYMENT_KEY
        p = seen.select(*[F.col(c).alias("_p_" + c) for c in key], F.col("RepaymentKey").alias("_p_key"),
                        F.col("_matches_initial").alias("_p_matches"), F.lit(True).alias("_p_seen"))
        cond = None
        for k in key:
            c = incoming[k].eqNullSafe(p["_p_" + k])
            cond = c if cond is None else cond & c
        rows = incoming.join(p, cond, "left")
        known = rows.where(F.col("_p_seen").isNotNull()).select(
            *incoming.columns, F.col("_p_key").alias("RepaymentKey"), F.col("_p_matches").alias("_matches_initial"))

        # A payment seen for the first time either updates rows of the initial
        # fact (equal key, NULL amounts never equal) or is inserted.
        initial_keys = self.initial.select(*key).distinct().withColumn("_hit", F.lit(True))
        first_seen = (rows.where(F.col("_p_seen").isNull()).select(*incoming.columns)
                      .join(initial_keys, key, "left")
                      .withColumn("_matches_initial", F.col("_hit").isNotNull()).drop("_hit"))
        matched = first_seen.where("_matches_initial").withColumn("RepaymentKey", F.lit(None).cast("bigint"))
        inserted = assign_surrogate_keys(
            first_seen.where(~F.col("_matches_initial")).withColumn("RepaymentKey", F.lit(None).cast("bigint")),
            "RepaymentKey", key, top, partitions(self.spark))
        cols = CHANGE_COLUMNS
        batch = known.select(*cols).unionByName(matched.select(*cols)).unionByName(inserted.select(*cols))
        path = f"{self.work_dir}/changes/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)

        written = self.spark.read.parquet(path)
        new_top = written.agg(F.max("RepaymentKey").alias("m")).first()["m"]
        if batch_id - (-1 if snapshot is None else snapshot) >= self.compact_every:
            (self._latest(batch_id, snapshot).select(*CHANGE_COLUMNS).write.mode("overwrite")
             .parquet(f"{self.work_dir}/snapshots/upto={batch_id}"))
            snapshot = batch_id
        if self.loans is not None:
            touched = written.select("LoanID").distinct()
            loans = self.loans.join(touched, "LoanID", "left_semi")
            payments = self._fact_from(self._latest(batch_id, snapshot)).join(touched, "LoanID", "left_semi")
            (refresh_loan_status(loans, payments).write.mode("overwrite")
             .parquet(f"{self.work_dir}/balances/batch_id={batch_id}"))
        (self.spark.createDataFrame([(batch_id, max(top, int(new_top or 0)), snapshot)], COMMITS)
         .coalesce(1).write.mode("append").parquet(f"{self.work_dir}/commits"))

    def _fact_from(self, state: DataFrame) -> DataFrame:
        """Initial rows updated by matching winners, plus the stream's inserted payments."""
        key = S.PAYMENT_KEY
        updates = state.where(F.col("_matches_initial")).select(
            *[F.col(c).alias("_u_" + c) for c in key + S.PAYMENT_UPDATE_COLUMNS])
        cond = None
        for k in key:
            c = self.initial[k] == updates["_u_" + k]
            cond = c if cond is None else cond & c
        joined = self.initial.join(updates, cond, "left")
        hit = F.col("_u_LoanID").isNotNull()
        updated = joined.select(*[
            (F.when(hit, F.col("_u_" + c)).otherwise(F.col(c)) if c in S.PAYMENT_UPDATE_COLUMNS else F.col(c)).alias(c)
            for c in S.FACT_REPAYMENT.fieldNames()])
        inserted = state.where(~F.col("_matches_initial")).select(*S.FACT_REPAYMENT.fieldNames())
        return updated.unionByName(inserted)


def repayment_fact_stream(stream: DataFrame, merger: RepaymentFactMerger, checkpoint_dir: str):
    """Start the stream that keeps the repayment fact current; runs until the input is drained."""
    return (winning_versions(stream).writeStream.outputMode("update")
            .foreachBatch(merger).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())
