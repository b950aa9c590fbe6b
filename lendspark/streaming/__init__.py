"""Structured Streaming jobs: repayment staging, the repayment fact, loan balances, run status."""

from lendspark.streaming.repayments import (
    RepaymentFactMerger, read_feed_stream, repayment_fact_stream, stage_repayment_stream,
    staged_from_sink, winning_versions,
)
from lendspark.streaming.runs import RunStatusWriter, run_status_stream

__all__ = ["RepaymentFactMerger", "RunStatusWriter", "read_feed_stream", "repayment_fact_stream",
           "run_status_stream", "stage_repayment_stream", "staged_from_sink", "winning_versions"]
