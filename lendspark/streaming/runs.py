"""Live run status from the run event stream.

The run fold (min start, latest end event) is order-insensitive and
idempotent, so Spark's streaming aggregation keeps one small state row per run
and repeated events change nothing. Each micro-batch publishes the complete
run table into a folder named by its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark import schemas as S
from lendspark.plans.runs import finish_fold, run_fold


class RunStatusWriter:
    """``foreachBatch`` handler writing the complete run table after each batch.

    A batch's table goes to ``batch=<id>`` (overwritten if the batch is
    retried) and the batch is recorded in ``commits`` afterwards, so a restarted
    stream, or another reader, finds the latest finished table.
    """

    COMMITS = S.struct(("batch_id", S.LongType()))

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")

    def __call__(self, folded: DataFrame, batch_id: int) -> None:
        spark = folded.sparkSession
        finish_fold(folded).write.mode("overwrite").parquet(f"{self.out_dir}/batch={batch_id}")
        (spark.createDataFrame([(batch_id,)], self.COMMITS).coalesce(1)
         .write.mode("append").parquet(f"{self.out_dir}/commits"))

    def latest(self, spark: SparkSession) -> DataFrame:
        try:
            row = spark.read.schema(self.COMMITS).parquet(f"{self.out_dir}/commits").agg({"batch_id": "max"}).first()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                row = None
            else:
                raise
        if row is None or row[0] is None:
            return spark.createDataFrame([], S.RUN_LOG)
        return spark.read.schema(S.RUN_LOG).parquet(f"{self.out_dir}/batch={row[0]}")


def run_status_stream(events: DataFrame, writer: RunStatusWriter, checkpoint_dir: str):
    """Start the stream folding run events into one row per run."""
    folded = events.groupBy("LogID").agg(*run_fold())
    return (folded.writeStream.outputMode("complete").foreachBatch(writer)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
