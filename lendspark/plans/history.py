"""Reports that restate the past: customer versions, month-end portfolios and repayment curves.

Months are counted as ``year * 12 + month - 1``. Payments are summed per loan
and month before they meet the loans, and loans are followed by their changes,
not once for every month, so the work grows with the payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark import schemas as S
from lendspark.functions import measures as M
from lendspark.functions import rules
from lendspark.functions.dates import key_month, key_quarter, key_to_date, key_year
from lendspark.operators.dedup import latest_per_key
from lendspark.plans.dedup import version_order

#: The months that the reports cover, both included.
FIRST_MONTH, LAST_MONTH = 2020 * 12, 2025 * 12 + 11
UNDISBURSED = "Undisbursed"


def _month(key: Column) -> Column:
    return (key_year(key) * 12 + key_month(key) - 1).cast("int")


def customer_history(customers: DataFrame) -> DataFrame:
    """Every state of a customer with its period of validity.

    Rows with one CreatedDate are one version, undated ones the oldest. A
    version equal to the one before continues its period.
    """
    attributes = [c for c in S.CUSTOMER_ATTRIBUTES if c != "CreatedDate"]
    versions = latest_per_key(customers, ["CustomerID", "CreatedDate"], version_order(customers, "customer"))
    in_time = Window.partitionBy("CustomerID").orderBy(F.col("CreatedDate").asc_nulls_first())
    state = F.struct(*attributes)
    starts = versions.withColumn("_same", state.eqNullSafe(F.lag(state).over(in_time))).where("not _same")
    until = F.lead("CreatedDate").over(in_time)
    return (starts.withColumn("valid_to", until)
            .select("CustomerID", *attributes, F.col("CreatedDate").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def loan_customer_at_origination(fact_loan: DataFrame, history: DataFrame) -> DataFrame:
    """Each loan with its customer's name and address as they were on the day of origination.

    ``history`` holds the customers' states (``customer_history``). A loan older
    than all of them shows the first one, with ``known_then`` false. The states of a
    customer are joined as one row, so that the loans of a customer who holds very many can be split over tasks.
    """
    shown = ["FirstName", "LastName", "AddressLine1", "City", "State", "PostalCode", "Country", "valid_from", "is_current"]
    state = F.struct(F.col("valid_from").isNotNull().alias("_dated"), F.col("valid_from").alias("_from"), *shown)
    states = history.groupBy("CustomerID").agg(F.sort_array(F.collect_list(state)).alias("_states"))
    next_day = F.date_add("OriginationDate", 1).cast("timestamp_ntz")
    known = F.filter("_states", lambda s: ~s["_dated"] | (s["_from"] < next_day))
    return (fact_loan.select("LoanID", "CustomerID", key_to_date(F.col("OriginationDateKey")).alias("OriginationDate"))
            .join(states, "CustomerID", "left").withColumn("_known", known)
            .withColumn("_shown", F.coalesce(F.get("_known", F.size("_known") - 1), F.get("_states", F.lit(0))))
            .select("LoanID", "CustomerID", "OriginationDate", *[F.col(f"_shown.{c}").alias(c) for c in shown],
                    F.when(F.col("_states").isNotNull(), F.size("_known") > 0).alias("known_then")))


def _payments_by_month(fact_repayment: DataFrame) -> DataFrame:
    return fact_repayment.groupBy("LoanID", _month(F.col("PaymentDateKey")).alias("paid_in")).agg(
        F.sum("PaymentAmount").alias("amount"), F.sum("PrincipalComponent").alias("principal"),
        F.count_if(F.col("PaymentStatus") == "Late").alias("late"),
        F.count_if(F.col("PaymentStatus") == "Missed").alias("missed"))


def month_end_portfolio(spark: SparkSession, fact_loan: DataFrame, fact_repayment: DataFrame) -> DataFrame:
    """Loans by status, outstanding principal and default rate as they stood at each month end."""
    loans = fact_loan.select(
        "LoanKey", "LoanID", "DisbursedAmount",
        F.greatest(_month(F.col("OriginationDateKey")), F.lit(FIRST_MONTH)).alias("start"),
        _month(F.col("DisbursementDateKey")).alias("disbursed_in"))
    nothing = [F.lit(None).alias("disbursed"), F.lit(None).alias("principal"), F.lit(0).alias("late"), F.lit(0).alias("missed")]
    originated = loans.select("LoanKey", F.col("start").alias("month"), *nothing)
    disbursed = loans.where("disbursed_in is not null").select(
        "LoanKey", F.greatest("start", "disbursed_in").alias("month"), F.col("DisbursedAmount").alias("disbursed"), *nothing[1:])
    paid = loans.join(_payments_by_month(fact_repayment), "LoanID").select(
        "LoanKey", F.greatest("start", "paid_in").alias("month"), nothing[0], "principal", "late", "missed")
    changes = (originated.unionByName(disbursed).unionByName(paid).where(F.col("month") <= LAST_MONTH)
               .groupBy("LoanKey", "month").agg(F.max("disbursed").alias("disbursed"), F.sum("principal").alias("principal"),
                                                F.sum("late").alias("late"), F.sum("missed").alias("missed")))

    in_time = Window.partitionBy("LoanKey").orderBy("month")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    given = F.max("disbursed").over(so_far)
    repaid = rules.principal_paid(F.sum("principal").over(so_far))
    trouble = rules.troubled(F.sum("late").over(so_far), F.sum("missed").over(so_far))
    states = changes.select(
        "LoanKey", "month", rules.loan_status(given, repaid, trouble, F.lit(UNDISBURSED)).alias("status"),
        F.coalesce(F.greatest(given - repaid, F.when(given.isNotNull(), 0)), F.lit(0)).cast(S.SUM_MONEY).alias("owed"))
    before = states.withColumns({"was": F.lag("status").over(in_time), "owed_before": F.lag("owed").over(in_time)})

    counts = {"undisbursed_count": UNDISBURSED, "active_count": "Active",
              "delinquent_count": "Delinquent", "closed_count": "Closed"}
    moved = before.groupBy("month").agg(
        *[(F.count_if(F.col("status") == status) - F.count_if(F.col("was") == status)).alias(name)
          for name, status in counts.items()],
        F.sum(F.col("owed") - F.coalesce("owed_before", F.lit(0))).alias("outstanding"))
    # From here on there is one row for each month.
    months = spark.range(FIRST_MONTH, LAST_MONTH + 1).select(F.col("id").cast("int").alias("month"))
    until_now = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = months.join(moved, "month", "left").select(
        "month", *[F.coalesce(F.sum(c).over(until_now), F.lit(0)).alias(c) for c in [*counts, "outstanding"]])
    loan_count = sum((F.col(c) for c in counts), F.lit(0)).cast("bigint")
    return totals.withColumn("loan_count", loan_count).where("loan_count > 0").select(
        F.floor(F.col("month") / 12).cast("int").alias("Year"), (F.col("month") % 12 + 1).cast("int").alias("Month"),
        "loan_count", *counts, F.col("outstanding").cast(S.SUM_MONEY),
        M.ratio(F.col("delinquent_count"), F.col("loan_count")).alias("default_rate"))


def default_onset(fact_loan: DataFrame, fact_repayment: DataFrame) -> DataFrame:
    """When each loan first fell into default, what it owed then, and when that ended.

    A loan is in default at the end of a day if its payments up to that day put
    it there. Stored balances and flags play no part; loans never in default have no row.
    """
    so_far = Window.partitionBy("LoanID").orderBy("PaymentDateKey").rowsBetween(Window.unboundedPreceding, 0)
    days = (fact_repayment.where("PaymentDateKey is not null").groupBy("LoanID", "PaymentDateKey").agg(
                F.sum("PrincipalComponent").alias("principal"),
                F.count_if(F.col("PaymentStatus") == "Late").alias("late"),
                F.count_if(F.col("PaymentStatus") == "Missed").alias("missed"))
            .select("LoanID", "PaymentDateKey", rules.principal_paid(F.sum("principal").over(so_far)).alias("paid"),
                    rules.troubled(F.sum("late").over(so_far), F.sum("missed").over(so_far)).alias("troubled")))
    loan = ["LoanKey", "LoanID", "LoanType", "OriginationDateKey"]
    states = fact_loan.select(*loan, "DisbursedAmount").join(days, "LoanID").select(
        *loan, "PaymentDateKey", (F.col("DisbursedAmount") - F.col("paid")).cast(S.SUM_MONEY).alias("owed"),
        (rules.default_flag(F.col("DisbursedAmount"), F.col("paid"), F.col("troubled")) == 1).alias("in_default"))
    first = F.min(F.when(F.col("in_default"), F.col("PaymentDateKey"))).over(Window.partitionBy(*loan))
    day = F.col("PaymentDateKey")
    return (states.withColumn("first", first).where(day >= F.col("first")).groupBy(*loan, "first").agg(
                F.min_by("owed", day).alias("outstanding"), F.min(F.when(~F.col("in_default"), day)).alias("end"))
            .select("LoanID", "LoanType", key_to_date(F.col("first")).alias("default_date"),
                    (_month(F.col("first")) - _month(F.col("OriginationDateKey"))).alias("months_to_default"),
                    "outstanding", key_to_date(F.col("end")).alias("end_date")))


def vintage_repayment_curves(fact_loan: DataFrame, fact_repayment: DataFrame) -> DataFrame:
    """Cumulative collections of each origination quarter by months since origination."""
    key = F.col("OriginationDateKey")
    vintage = ["Year", "Quarter"]
    loans = fact_loan.where("DisbursedAmount > 0").select(
        "LoanID", "DisbursedAmount", key_year(key).alias("Year"), key_quarter(key).alias("Quarter"), _month(key).alias("start"))
    age = F.greatest(F.col("paid_in") - F.col("start"), F.lit(0)).alias("months_on_book")
    paid = (loans.join(_payments_by_month(fact_repayment), "LoanID").groupBy(*vintage, age)
            .agg(F.sum("amount").alias("amount"), F.sum("principal").alias("principal")))
    oldest = F.lit(LAST_MONTH) - (F.col("Year") * 12 + F.col("Quarter") * 3 - 1)
    # From here on there is one row for each vintage and month.
    curves = (loans.groupBy(*vintage).agg(M.money_sum("DisbursedAmount").alias("disbursed")).where(oldest >= 0)
              .withColumn("months_on_book", F.explode(F.sequence(F.lit(0), oldest))))
    so_far = Window.partitionBy(*vintage).orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    return (curves.join(paid, [*vintage, "months_on_book"], "left")
            .withColumns({name: F.coalesce(F.sum(source).over(so_far), F.lit(0)).cast(S.SUM_MONEY)
                          for name, source in {"collected": "amount", "principal_repaid": "principal"}.items()})
            .select(*vintage, "months_on_book", "disbursed", "collected", "principal_repaid",
                    M.ratio(F.col("principal_repaid"), F.col("disbursed")).alias("repaid_share")))
