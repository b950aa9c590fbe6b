"""Small constructors shared by the tests."""

import datetime as dt
import os
from decimal import Decimal

from lendspark import schemas as S


def data_dir(size: str) -> str:
    """A data set folder below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def day(text):
    return None if text is None else dt.date.fromisoformat(text)


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def empty_warehouse(spark):
    return {"dim_customer": spark.createDataFrame([], S.DIM_CUSTOMER),
            "fact_loan": spark.createDataFrame([], S.FACT_LOAN),
            "fact_repayment": spark.createDataFrame([], S.FACT_REPAYMENT)}
