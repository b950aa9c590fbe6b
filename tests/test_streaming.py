"""Streaming jobs end where the batch jobs end, whatever the batching and arrival order."""

import pytest
from pyspark.sql import functions as F

from lendspark import schemas as S
from lendspark import streaming
from lendspark.operators.calendar import build_calendar
from lendspark.plans import dedup, loans, staging
from lendspark.plans.status import refresh_loan_status
from lendspark.sources import read_table
from helpers import data_dir


def split_feed(df, folder, parts=4):
    """Write a feed as several files in a shuffled order, one per arriving batch."""
    shuffled = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in reversed(range(parts)):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/batch_{p}")
    return folder


def stream_of(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_staging_stream_equals_batch_staging_and_survives_restart(spark, tmp_path):
    feed = read_table(spark, data_dir("sf0.001"), "repayment_file")
    src = split_feed(feed, str(tmp_path / "in"))
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    streaming.stage_repayment_stream(stream_of(spark, src, S.REPAYMENT_FEED), sink, ck).awaitTermination()
    # A restart on the same checkpoint stages nothing twice.
    streaming.stage_repayment_stream(stream_of(spark, src, S.REPAYMENT_FEED), sink, ck).awaitTermination()
    streamed = streaming.staged_from_sink(spark, sink)
    batch = staging.stage(feed, "repayment")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_late_record_with_older_date_does_not_displace_winner(spark, tmp_path):
    def rec(rid, status, created):
        return (rid, "LN-1", "5", "2024-03-01", "100.00", "90.00", "10.00", "0.00", status, created)
    newer = spark.createDataFrame([rec("2", "OnTime", "2024-03-05 00:00:00")], S.REPAYMENT_FEED)
    older = spark.createDataFrame([rec("1", "Late", "2024-03-01 00:00:00")], S.REPAYMENT_FEED)
    newer.write.parquet(str(tmp_path / "in/a"))
    older.write.parquet(str(tmp_path / "in/b"))
    empty = spark.createDataFrame([], S.FACT_REPAYMENT)
    merger = streaming.RepaymentFactMerger(spark, empty, str(tmp_path / "state"), build_calendar(spark))
    streaming.repayment_fact_stream(stream_of(spark, str(tmp_path / "in"), S.REPAYMENT_FEED), merger,
                                    str(tmp_path / "ck")).awaitTermination()
    rows = merger.fact().collect()
    assert [(r["PaymentStatus"], r["RepaymentKey"]) for r in rows] == [("OnTime", 1)]
