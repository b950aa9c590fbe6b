"""Portfolio reports over the published warehouse.

Loan amounts are always summed on the loan fact itself, never after a join to
payments (which would repeat a loan once per payment). Where payments must
meet loans, they are first reduced to one row per loan, so the join carries
one row per loan instead of one per payment. Periods come from the date keys
(``YYYYMMDD``) by arithmetic, so no calendar join is needed for grouping.
Windows here only ever run over already aggregated, small results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark import schemas as S
from lendspark.functions import measures as M
from lendspark.functions.dates import key_month, key_parts, key_quarter, key_to_date, key_year

DATE_ROLES = {
    "origination": "OriginationDateKey",
    "disbursement": "DisbursementDateKey",
    "maturity": "MaturityDateKey",
    "payment": "PaymentDateKey",
}


def portfolio_totals(fact_loan: DataFrame) -> DataFrame:
    """Approved, disbursed, repaid and outstanding over every loan, in one row."""
    amounts = fact_loan.agg(*M.loan_measures())
    return amounts.select("loan_count", "approved", "disbursed", "repaid", "outstanding",
                          M.ratio(F.col("repaid"), F.col("disbursed")).alias("collection_ratio"))


def default_summary(fact_loan: DataFrame) -> DataFrame:
    """Number of loans in default and the default rate, in one row."""
    agg = fact_loan.agg(*M.loan_measures(amounts=False))
    return agg.select("loan_count", "default_count",
                      M.ratio(F.col("default_count"), F.col("loan_count")).alias("default_rate"))


def breakdown(fact_loan: DataFrame, *group_cols: str) -> DataFrame:
    """All portfolio measures per group, grouping values exactly as stored."""
    agg = fact_loan.groupBy(*group_cols).agg(*M.loan_measures())
    return agg.select(*group_cols, "loan_count", "approved", "disbursed", "repaid", "outstanding",
                      "default_count", *M.loan_ratios())


def breakdown_by_loan_type(fact_loan: DataFrame) -> DataFrame:
    return breakdown(fact_loan, "LoanType")


def breakdown_by_channel(fact_loan: DataFrame) -> DataFrame:
    return breakdown(fact_loan, "Channel")


def breakdown_by_status(fact_loan: DataFrame) -> DataFrame:
    return breakdown(fact_loan, "Status")


def breakdown_by_customer(fact_loan: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Measures per customer, computed before the names are attached."""
    per_customer = breakdown(fact_loan, "CustomerID")
    names = dim_customer.select("CustomerID", "FirstName", "LastName")
    return (per_customer.join(names, "CustomerID", "left")
            .select("CustomerID", "FirstName", "LastName", *M.MEASURE_COLUMNS))


def default_trend(fact_loan: DataFrame) -> DataFrame:
    """Default rate by month of origination."""
    key = F.col("OriginationDateKey")
    agg = (fact_loan.groupBy(key_year(key).alias("Year"), key_month(key).alias("Month"))
           .agg(*M.loan_measures(amounts=False)))
    return agg.select("Year", "Month", "loan_count", "default_count",
                      M.ratio(F.col("default_count"), F.col("loan_count")).alias("default_rate"))


def origination_trend(fact_loan: DataFrame) -> DataFrame:
    """Loans and approved and disbursed amounts by month of origination."""
    key = F.col("OriginationDateKey")
    return (fact_loan.groupBy(key_year(key).alias("Year"), key_month(key).alias("Month"))
            .agg(M.row_count().alias("loan_count"),
                 M.money_sum("ApprovedAmount").alias("approved"),
                 M.money_sum("DisbursedAmount").alias("disbursed")))


def _payment_sums():
    return [M.money_sum(src).alias(name) for name, src in M.PAYMENT_AMOUNTS.items()]


def repayment_trend(fact_repayment: DataFrame) -> DataFrame:
    """Payments and collected amounts by month of payment."""
    key = F.col("PaymentDateKey")
    return (fact_repayment.groupBy(key_year(key).alias("Year"), key_month(key).alias("Month"))
            .agg(M.row_count().alias("payment_count"), *_payment_sums()))


def period_slice(fact_loan: DataFrame, date_role: str = "disbursement", grain: str = "quarter") -> DataFrame:
    """Loan amounts by period of any date role; loans without that date are left out."""
    if date_role not in DATE_ROLES or date_role == "payment":
        raise ValueError(f"date role must be origination, disbursement or maturity, not {date_role!r}")
    key = F.col(DATE_ROLES[date_role])
    periods = key_parts(key, grain)
    agg = (fact_loan.where(key.isNotNull()).groupBy(*periods)
           .agg(M.row_count().alias("loan_count"),
                *[M.money_sum(src).alias(name) for name, src in M.LOAN_AMOUNTS.items()]))
    return agg


def portfolio_period_cube(fact_loan: DataFrame) -> DataFrame:
    """Loan amounts and defaults for every date role, period length and breakdown.

    The loans are read once and summed by day and all three attributes; the
    sixteen combinations of period length and breakdown are made of these sums.
    """
    roles = F.array(*[F.struct(F.lit(role).alias("date_role"), F.col(column).alias("key"))
                      for role, column in DATE_ROLES.items() if role != "payment"])
    amounts = list(M.LOAN_AMOUNTS)
    attributes = {"loan_type": "LoanType", "channel": "Channel", "status": "Status"}
    daily = (fact_loan.withColumn("_role", F.explode(roles)).where("_role.key is not null")
             .groupBy("_role.date_role", "_role.key", *attributes.values())
             .agg(M.row_count().alias("loan_count"), M.flag_sum("DefaultFlag").alias("default_count"),
                  *[M.money_sum(src).alias(name) for name, src in M.LOAN_AMOUNTS.items()]))
    day = key_to_date(F.col("key"))
    periods = F.array(*[F.struct(F.lit(grain).alias("grain"), (day if grain == "day" else F.trunc(day, grain)).alias("period_start"))
                        for grain in ("day", "month", "quarter", "year")])
    breakdowns = F.array(*[F.struct(F.lit(name).alias("breakdown"), (F.col(c) if c else F.lit(None).cast("string")).alias("segment"))
                           for name, c in {"all": None, **attributes}.items()])
    return (daily.withColumn("_period", F.explode(periods)).withColumn("_breakdown", F.explode(breakdowns))
            .groupBy("date_role", "_period.grain", "_period.period_start", "_breakdown.breakdown", "_breakdown.segment")
            .agg(F.sum("loan_count").alias("loan_count"), *[M.money_sum(name).alias(name) for name in amounts],
                 F.sum("default_count").alias("default_count")))


def segment_ranking(fact_loan: DataFrame) -> DataFrame:
    """Loan type and channel segments ranked by default rate, then collection ratio."""
    segments = breakdown(fact_loan, "LoanType", "Channel")
    order = Window.orderBy(F.col("default_rate").asc_nulls_last(), F.col("collection_ratio").desc_nulls_last())
    return segments.select("LoanType", "Channel", "loan_count", "default_rate", "collection_ratio",
                           F.rank().over(order).cast("int").alias("segment_rank"))


def vintage_default_rates(fact_loan: DataFrame) -> DataFrame:
    """Default rate by origination quarter and loan type."""
    key = F.col("OriginationDateKey")
    agg = (fact_loan.groupBy(key_year(key).alias("Year"), key_quarter(key).alias("Quarter"), "LoanType")
           .agg(M.row_count().alias("loan_count"),
                F.count("DisbursedAmount").cast("bigint").alias("disbursed_count"),
                M.flag_sum("DefaultFlag").alias("default_count")))
    return agg.select("Year", "Quarter", "LoanType", "loan_count", "disbursed_count", "default_count",
                      M.ratio(F.col("default_count"), F.col("loan_count")).alias("default_rate"))


def repayment_by_loan_type(fact_repayment: DataFrame, fact_loan: DataFrame) -> DataFrame:
    """Collections by the loan type of each payment's loan; unknown loans form the NULL group.

    Payments are summed per loan first, so the join meets one row per loan.
    """
    per_loan = fact_repayment.groupBy("LoanID").agg(
        M.row_count().alias("_count"),
        *[F.sum(src).alias("_" + name) for name, src in M.PAYMENT_AMOUNTS.items()])
    typed = per_loan.join(fact_loan.select("LoanID", "LoanType"), "LoanID", "left")
    return typed.groupBy("LoanType").agg(
        F.sum("_count").cast("bigint").alias("payment_count"),
        *[M.money_sum("_" + name).alias(name) for name in M.PAYMENT_AMOUNTS])


def repayment_star_join(fact_repayment: DataFrame, fact_loan: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every payment with its calendar month, loan attributes and customer name.

    Both lookups are left joins on unique keys, so a payment row is never
    repeated. A customer holding a large share of payments makes one join
    partition hot; adaptive execution splits such a partition.
    """
    loans = fact_loan.select("LoanID", "LoanType", "Channel", F.col("Status").alias("LoanStatus"))
    names = dim_customer.select("CustomerID", "FirstName", "LastName")
    key = F.col("PaymentDateKey")
    return (fact_repayment.join(loans, "LoanID", "left").join(names, "CustomerID", "left")
            .select("RepaymentKey", "LoanID", "CustomerID", key_to_date(key).alias("PaymentDate"),
                    key_year(key).alias("Year"), key_month(key).alias("Month"), "PaymentAmount",
                    "PaymentStatus", "LoanType", "Channel", "LoanStatus", "FirstName", "LastName"))


def loan_star_join(fact_loan: DataFrame, dim_customer: DataFrame, dim_date: DataFrame,
                   date_role: str = "origination") -> DataFrame:
    """Every loan with the calendar attributes of one of its dates and its customer's name.

    The calendar is broadcast (its size is bounded by the days it spans); the
    customer lookup is a left join on the unique CustomerID, so a loan row is
    never repeated.
    """
    key_col = DATE_ROLES[date_role]
    cal = F.broadcast(dim_date.select(F.col("DateKey").alias("_key"), "Year", "Quarter", "Month", "MonthName"))
    names = dim_customer.select("CustomerID", "FirstName", "LastName")
    dated = fact_loan.join(cal, fact_loan[key_col] == cal["_key"], "left").drop("_key")
    return (dated.join(names, "CustomerID", "left")
            .select("LoanKey", "LoanID", "CustomerID", "FirstName", "LastName", key_col,
                    F.col("Year").cast("int").alias("Year"), F.col("Quarter").cast("int").alias("Quarter"),
                    F.col("Month").cast("int").alias("Month"), "MonthName", "LoanType", "Channel", "Status",
                    "ApprovedAmount", "DisbursedAmount", "TotalPaidAmount", "OutstandingPrincipal",
                    "DefaultFlag"))


def top_customers_by_outstanding(fact_loan: DataFrame, dim_customer: DataFrame, top: int = 20) -> DataFrame:
    """The customers with the largest outstanding principal (a top-k report)."""
    per_customer = fact_loan.groupBy("CustomerID").agg(
        M.row_count().alias("loan_count"), M.money_sum("OutstandingPrincipal").alias("outstanding"))
    leaders = per_customer.orderBy(F.col("outstanding").desc(), F.col("CustomerID").asc_nulls_last()).limit(top)
    names = dim_customer.select("CustomerID", "FirstName", "LastName")
    ranked = leaders.join(names, "CustomerID", "left").withColumn(
        "exposure_rank", F.row_number().over(
            Window.orderBy(F.col("outstanding").desc(), F.col("CustomerID").asc_nulls_last())).cast("int"))
    return ranked.select("exposure_rank", "CustomerID", "FirstName", "LastName", "loan_count", "outstanding")


def collections_worklist(fact_loan: DataFrame, fact_repayment: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Delinquent loans with contact details, balance and payment record."""
    delinquent = fact_loan.where(F.col("Status") == "Delinquent").select(
        "LoanID", "CustomerID", "OutstandingPrincipal")
    # Counting per loan first (a partial aggregate per task) keeps a loan with
    # very many payments from concentrating raw rows in one join task.
    record = fact_repayment.groupBy("LoanID").agg(
        F.count_if(F.col("PaymentStatus") == "Late").cast("bigint").alias("LateCount"),
        F.count_if(F.col("PaymentStatus") == "Missed").cast("bigint").alias("MissedCount"),
        F.max("PaymentDateKey").alias("_last_key"))
    contacts = dim_customer.select("CustomerID", "FirstName", "LastName", "Email", "Phone")
    return (delinquent.join(record, "LoanID", "left").join(contacts, "CustomerID", "left")
            .select("LoanID", "CustomerID", "FirstName", "LastName", "Email", "Phone",
                    "OutstandingPrincipal",
                    F.coalesce(F.col("LateCount"), F.lit(0)).cast("bigint").alias("LateCount"),
                    F.coalesce(F.col("MissedCount"), F.lit(0)).cast("bigint").alias("MissedCount"),
                    key_to_date(F.col("_last_key")).alias("last_payment_date")))


def payment_status_mix(fact_repayment: DataFrame) -> DataFrame:
    """Share of each payment status among a month's payments."""
    key = F.col("PaymentDateKey")
    agg = (fact_repayment.groupBy(key_year(key).alias("Year"), key_month(key).alias("Month"), "PaymentStatus")
           .agg(M.row_count().alias("payment_count"), M.money_sum("PaymentAmount").alias("amount")))
    month_total = F.sum("payment_count").over(Window.partitionBy("Year", "Month"))
    return agg.withColumn("share_of_month", M.ratio(F.col("payment_count"), month_total))


def approx_paying_customers_by_month(fact_repayment: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct paying customers per month (HyperLogLog++), exact payment count."""
    key = F.col("PaymentDateKey")
    return (fact_repayment.groupBy(key_year(key).alias("Year"), key_month(key).alias("Month"))
            .agg(F.approx_count_distinct("CustomerID", rsd).cast("bigint").alias("paying_customers"),
                 M.row_count().alias("payment_count")))


def loan_amount_quantiles(fact_loan: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of approved amounts per loan type.

    ``percentile_approx`` keeps a bounded sketch per group and task, with rank
    error at most ``n / accuracy``.
    """
    q = F.percentile_approx(F.col("ApprovedAmount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = fact_loan.groupBy("LoanType").agg(M.row_count().alias("loan_count"), q.alias("_q"))
    return agg.select("LoanType", "loan_count",
                      F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p90"),
                      F.col("_q")[2].cast("double").alias("p99"))


def repaid_reconciliation(fact_loan: DataFrame, fact_repayment: DataFrame) -> DataFrame:
    """Collected amounts on loans against the payment fact, isolating unknown loans."""
    per_loan = fact_repayment.groupBy("LoanID").agg(F.sum("PaymentAmount").alias("_paid"))
    known = fact_loan.select("LoanID").distinct().withColumn("_known", F.lit(True))
    payments = per_loan.join(known, "LoanID", "left").select(
        F.lit(None).cast(S.MONEY).alias("_loan_paid"), "_paid", F.col("_known").isNull().alias("_unknown"))
    loans = fact_loan.select(F.col("TotalPaidAmount").alias("_loan_paid"),
                             F.lit(None).cast(S.SUM_MONEY).alias("_paid"), F.lit(False).alias("_unknown"))
    both = payments.unionByName(loans)
    out = both.agg(M.money_sum("_loan_paid").alias("repaid_from_loans"),
                   M.money_sum("_paid").alias("repaid_from_payments"),
                   M.money_sum(F.when(F.col("_unknown"), F.col("_paid"))).alias("unknown_loan_payments"))
    return out.withColumn("difference", (F.col("repaid_from_payments") - F.col("repaid_from_loans"))
                          .cast("decimal(29,2)"))


# Months since a delinquent loan's last payment, as reporting buckets (lower bound, label).
AGING_BUCKETS = [(0, "0-1"), (2, "2-3"), (4, "4-6"), (7, "7-12"), (13, "13+")]


def collections_aging(fact_loan: DataFrame, fact_repayment: DataFrame, as_of_month: int | None = None) -> DataFrame:
    """Delinquent loans bucketed by whole months since their last payment.

    ``as_of_month`` is ``year * 12 + month``; by default the latest payment
    month in the repayment fact (one scalar to the driver). Payments are
    reduced to each loan's last payment month before they meet the loans;
    loans without payments form the 'none' bucket.
    """
    key = F.col("PaymentDateKey")
    month_index = key_year(key) * 12 + key_month(key)
    if as_of_month is None:
        as_of_month = fact_repayment.agg(F.max(month_index)).first()[0] or 0
    last = fact_repayment.groupBy("LoanID").agg(F.max(month_index).alias("_last_month"))
    delinquent = fact_loan.where(F.col("Status") == "Delinquent").select("LoanID", "OutstandingPrincipal")
    aged = delinquent.join(last, "LoanID", "left")
    months = F.lit(int(as_of_month)) - F.col("_last_month")
    bucket = F.lit("none")
    for low, label in AGING_BUCKETS:
        bucket = F.when(months >= low, F.lit(label)).otherwise(bucket)
    return (aged.groupBy(bucket.alias("months_since_payment"))
            .agg(M.row_count().alias("loan_count"), M.money_sum("OutstandingPrincipal").alias("outstanding")))


def customer_exposure_by_segment(fact_loan: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Outstanding principal by customer country and loan type, with the largest customer's share.

    Loans are summed per (customer, loan type) first, so each customer reaches
    the dimension join as few rows; the largest customer per segment comes from
    a max over those sums.
    """
    per_customer = fact_loan.groupBy("CustomerID", "LoanType").agg(
        M.money_sum("OutstandingPrincipal").alias("_outstanding"))
    countries = dim_customer.select("CustomerID", "Country")
    segments = per_customer.join(countries, "CustomerID", "left").groupBy("Country", "LoanType").agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        F.sum("_outstanding").cast(S.SUM_MONEY).alias("outstanding"),
        F.max("_outstanding").cast(S.SUM_MONEY).alias("largest_customer_outstanding"))
    return segments.withColumn("largest_customer_share",
                               M.ratio(F.col("largest_customer_outstanding"), F.col("outstanding")))


def payment_cadence_gaps(fact_loan: DataFrame, fact_repayment: DataFrame) -> DataFrame:
    """Loans whose monthly payments skip one or more calendar months before maturity.

    A loan's paid months are the distinct months of its payments up to its
    maturity month (all of them when the maturity is unknown). Between its
    first and last paid month, every month without a payment is missing; a
    run of consecutive missing months is one gap. Payments are reduced to
    distinct (loan, month) pairs before any shuffle, so a loan with very many
    payments reaches the join and the window as at most one row per month.
    """
    key = F.col("PaymentDateKey")
    months = (fact_repayment.where(key.isNotNull() & F.col("LoanID").isNotNull())
              .select("LoanID", (key_year(key) * 12 + key_month(key) - 1).alias("_m")).distinct())
    maturity = F.col("MaturityDateKey")
    loans = fact_loan.select("LoanKey", "LoanID", "CustomerID",
                             (key_year(maturity) * 12 + key_month(maturity) - 1).alias("_maturity"))
    paid = (loans.join(months, "LoanID")
            .where(F.col("_maturity").isNull() | (F.col("_m") <= F.col("_maturity"))))
    previous = F.lag("_m").over(Window.partitionBy("LoanKey", "LoanID", "CustomerID").orderBy("_m"))
    gaps = paid.withColumn("_gap", F.col("_m") - previous - 1)

    def month_start(index: Column) -> Column:
        return F.make_date(F.floor(index / 12).cast("int"), (F.pmod(index, F.lit(12)) + 1).cast("int"), F.lit(1))

    per_loan = gaps.groupBy("LoanKey", "LoanID", "CustomerID").agg(
        F.min("_m").alias("_first"), F.max("_m").alias("_last"),
        M.row_count().alias("months_paid"),
        F.coalesce(F.sum("_gap"), F.lit(0)).cast("bigint").alias("missing_months"),
        F.count_if(F.col("_gap") > 0).cast("bigint").alias("gap_count"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"))
    return (per_loan.where(F.col("missing_months") > 0)
            .select("LoanKey", "LoanID", "CustomerID",
                    month_start(F.col("_first")).alias("first_payment_month"),
                    month_start(F.col("_last")).alias("last_payment_month"),
                    "months_paid", "missing_months", "gap_count", "longest_gap"))
