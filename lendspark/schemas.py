"""Declared schemas, required columns, text limits and keys of every table.

Schemas are fixed, never inferred. Identifiers are 64-bit; money is
``decimal(18,2)``; rates are ``decimal(5,4)`` fractions; timestamps carry no
zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import (
    BooleanType, ByteType, DateType, DecimalType, IntegerType, LongType,
    ShortType, StringType, StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(5, 4)
SUM_MONEY = DecimalType(28, 2)

# The default calendar the warehouse covers, both ends included.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- staging
STG_CUSTOMER = struct(
    ("CustomerID", LongType()), ("FirstName", StringType()), ("LastName", StringType()),
    ("DOB", DateType()), ("Email", StringType()), ("Phone", StringType()),
    ("AddressLine1", StringType()), ("City", StringType()), ("State", StringType()),
    ("PostalCode", StringType()), ("Country", StringType()), ("CreatedDate", TimestampNTZType()),
)

STG_ORIGINATION = struct(
    ("LoanOriginationID", LongType()), ("LoanID", StringType()), ("CustomerID", LongType()),
    ("ApplicationDate", DateType()), ("ApprovalDate", DateType()), ("LoanAmount", MONEY),
    ("InterestRate", RATE), ("LoanTermMonths", IntegerType()), ("LoanType", StringType()),
    ("Channel", StringType()), ("Status", StringType()), ("CreatedDate", TimestampNTZType()),
)

STG_DISBURSEMENT = struct(
    ("DisbursementID", LongType()), ("LoanID", StringType()), ("CustomerID", LongType()),
    ("DisbursementDate", DateType()), ("DisbursedAmount", MONEY),
    ("DisbursementMethod", StringType()), ("CreatedDate", TimestampNTZType()),
)

STG_REPAYMENT = struct(
    ("RepaymentID", LongType()), ("LoanID", StringType()), ("CustomerID", LongType()),
    ("PaymentDate", DateType()), ("PaymentAmount", MONEY), ("PrincipalComponent", MONEY),
    ("InterestComponent", MONEY), ("LateFee", MONEY), ("PaymentStatus", StringType()),
    ("CreatedDate", TimestampNTZType()),
)

# Source extracts: the operational database rounds loan amounts to whole units
# and keeps rates with three decimals.
SRC_CUSTOMER = STG_CUSTOMER
SRC_ORIGINATION = struct(
    ("LoanOriginationID", LongType()), ("LoanID", StringType()), ("CustomerID", LongType()),
    ("ApplicationDate", DateType()), ("ApprovalDate", DateType()), ("LoanAmount", DecimalType(18, 0)),
    ("InterestRate", DecimalType(4, 3)), ("LoanTermMonths", IntegerType()), ("LoanType", StringType()),
    ("Channel", StringType()), ("Status", StringType()), ("CreatedDate", TimestampNTZType()),
)

# Text feeds: every field arrives as the text of one CSV column.
DISBURSEMENT_FEED = struct(*[(f.name, StringType()) for f in STG_DISBURSEMENT.fields])
REPAYMENT_FEED = struct(*[(f.name, StringType()) for f in STG_REPAYMENT.fields])

# Columns staging requires, and the longest text each column may hold
# (in characters).
REQUIRED = {
    "customer": ["CustomerID"],
    "origination": ["LoanOriginationID", "LoanID", "CustomerID"],
    "disbursement": ["DisbursementID", "LoanID", "CustomerID"],
    "repayment": ["RepaymentID", "LoanID", "CustomerID"],
}

TEXT_LIMITS = {
    "customer": {"FirstName": 50, "LastName": 50, "Email": 100, "Phone": 20,
                 "AddressLine1": 100, "City": 50, "State": 50, "PostalCode": 20,
                 "Country": 50},
    "origination": {"LoanID": 50, "LoanType": 50, "Channel": 50, "Status": 50},
    "disbursement": {"LoanID": 50, "DisbursementMethod": 50},
    "repayment": {"LoanID": 50, "PaymentStatus": 20},
}

STAGING_SCHEMAS = {
    "customer": STG_CUSTOMER,
    "origination": STG_ORIGINATION,
    "disbursement": STG_DISBURSEMENT,
    "repayment": STG_REPAYMENT,
}

FEEDS = ("customer", "origination", "disbursement", "repayment")

# Record ids that order versions after CreatedDate, per feed.
RECORD_ID = {
    "origination": "LoanOriginationID",
    "disbursement": "DisbursementID",
    "repayment": "RepaymentID",
}

# Business keys the deduplication keeps one row for.
BUSINESS_KEY = {
    "customer": ["CustomerID"],
    "origination": ["LoanID"],
    "disbursement": ["LoanID"],
    "repayment": ["LoanID", "CustomerID", "PaymentDate", "PaymentAmount"],
}

# -------------------------------------------------------------- warehouse
DIM_DATE = StructType([
    StructField("DateKey", IntegerType(), False), StructField("Date", DateType(), False),
    StructField("Year", ShortType(), False), StructField("Quarter", ByteType(), False),
    StructField("Month", ByteType(), False), StructField("MonthName", StringType(), False),
    StructField("Day", ByteType(), False), StructField("DayOfWeekName", StringType(), False),
])

CUSTOMER_ATTRIBUTES = ["FirstName", "LastName", "DOB", "Email", "Phone", "AddressLine1",
                       "City", "State", "PostalCode", "Country", "CreatedDate"]

DIM_CUSTOMER = struct(("DimCustomerKey", LongType()), *[(f.name, f.dataType) for f in STG_CUSTOMER.fields])

FACT_LOAN = struct(
    ("LoanKey", LongType()), ("LoanID", StringType()), ("CustomerID", LongType()),
    ("OriginationDateKey", IntegerType()), ("DisbursementDateKey", IntegerType()),
    ("MaturityDateKey", IntegerType()), ("ApprovedAmount", MONEY), ("DisbursedAmount", MONEY),
    ("InterestRate", RATE), ("LoanTermMonths", IntegerType()), ("LoanType", StringType()),
    ("Channel", StringType()), ("Status", StringType()), ("TotalPaidAmount", MONEY),
    ("OutstandingPrincipal", MONEY), ("DefaultFlag", IntegerType()),
)

# Columns a reload of a loan overwrites; the payment metrics are kept.
LOAN_ORIGINATION_COLUMNS = ["CustomerID", "OriginationDateKey", "DisbursementDateKey",
                            "MaturityDateKey", "ApprovedAmount", "DisbursedAmount",
                            "InterestRate", "LoanTermMonths", "LoanType", "Channel", "Status"]
LOAN_METRIC_COLUMNS = ["TotalPaidAmount", "OutstandingPrincipal", "Status", "DefaultFlag"]

FACT_REPAYMENT = struct(
    ("RepaymentKey", LongType()), ("LoanID", StringType()), ("CustomerID", LongType()),
    ("PaymentDateKey", IntegerType()), ("PaymentAmount", MONEY), ("PrincipalComponent", MONEY),
    ("InterestComponent", MONEY), ("LateFee", MONEY), ("PaymentStatus", StringType()),
)
PAYMENT_KEY = ["LoanID", "CustomerID", "PaymentDateKey", "PaymentAmount"]
PAYMENT_UPDATE_COLUMNS = ["PrincipalComponent", "InterestComponent", "LateFee", "PaymentStatus"]

# Columns the warehouse requires, and the longest text each column may hold (in characters).
WAREHOUSE_REQUIRED = {
    "dim_customer": ["DimCustomerKey", "CustomerID"],
    "fact_loan": ["LoanKey", "LoanID", "CustomerID", "OriginationDateKey"],
    "fact_repayment": ["RepaymentKey", "LoanID", "CustomerID", "PaymentDateKey"],
}
WAREHOUSE_TEXT_LIMITS = {
    "dim_customer": TEXT_LIMITS["customer"],
    "fact_loan": TEXT_LIMITS["origination"],
    "fact_repayment": TEXT_LIMITS["repayment"],
}

RUN_EVENTS = struct(
    ("LogID", LongType()), ("PipelineName", StringType()), ("RunStatus", StringType()),
    ("EventUTC", TimestampNTZType()), ("Notes", StringType()),
)

RUN_LOG = struct(
    ("LogID", LongType()), ("PipelineName", StringType()), ("RunStatus", StringType()),
    ("RunStartedUTC", TimestampNTZType()), ("RunEndedUTC", TimestampNTZType()),
    ("Notes", StringType()),
)

WAREHOUSE_TABLES = ("dim_date", "dim_customer", "fact_loan", "fact_repayment")

# Names of the published tables as delivered to the jobs.
PUBLISHED = {
    "dim_customer": "warehouse_customer",
    "fact_loan": "warehouse_loan",
    "fact_repayment": "warehouse_repayment",
}

SOURCES = {
    "customer": "customer_source",
    "origination": "origination_source",
    "disbursement": "disbursement_file",
    "repayment": "repayment_file",
}

__all__ = [name for name in dir() if name.isupper()] + [
    "struct", "BooleanType", "ByteType", "DateType", "DecimalType", "IntegerType", "LongType", "ShortType",
    "StringType", "StructField", "StructType", "TimestampNTZType"]
