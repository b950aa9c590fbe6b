"""Jobs read a table whole, whether it is one file or a folder of part files."""

import os

import pytest
from helpers import data_dir

from lendspark import queries
from lendspark.operators.calendar import build_calendar
from lendspark.sources import read_table

TABLES = ("customer_source", "repayment_file", "run_events", "warehouse_loan", "warehouse_repayment")


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """The smallest tables, each as a folder of three files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in TABLES:
        read_table(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert len([f for f in os.listdir(f"{folder}/repayment_file.parquet") if f.endswith(".parquet")]) == 3
    return folder


@pytest.mark.parametrize("name", ["stream_repayment_staging", "stream_repayments_to_fact", "stream_run_status"])
def test_streams_read_every_part_file(spark, parts, name):
    stream = getattr(queries, name)
    assert stream(spark, parts).count() == stream(spark, data_dir("sf0.001")).count() > 0


def test_customer_extract_without_created_date_gets_the_load_time(spark, parts, tmp_path):
    read_table(spark, parts, "customer_source").drop("CreatedDate").write.parquet(f"{tmp_path}/customer_source.parquet")
    staged = queries.stage_customers(spark, str(tmp_path))
    assert staged.count() > 0 and staged.where("CreatedDate is null").count() == 0
    assert queries.stage_customers(spark, parts).where("CreatedDate is null").count() > 0


def test_calendar_may_span_centuries(spark):
    assert build_calendar(spark, "1700-01-01", "2099-12-31").count() == 146097
