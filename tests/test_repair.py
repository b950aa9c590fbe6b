"""Repairs of the warehouse: what they promise beside the rows that their statements check."""

import pytest

from lendspark import queries
from lendspark.plans import repair
from lendspark.session import new_run_dir
from helpers import data_dir


def test_a_second_removal_of_repeated_payments_removes_nothing(spark):
    root = new_run_dir(spark, "repair-test")
    initial = queries.Tables(spark, data_dir("sf0.001")).warehouse()
    assert repair.remove_repeated_payments(spark, root, initial).count() > 0
    assert repair.remove_repeated_payments(spark, root, initial).count() == 0
