"""Default propensity: which active loans look likely to become delinquent.

A logistic regression (Spark ML, trained with distributed tree aggregation)
learns from the past: what was known of each loan at an earlier date, and whether it
came into default in the months that followed. Loans that were in default or repaid at that date teach nothing.
Active loans are then scored by what is known of them today.
Payment history is reduced to one row per loan before it meets the loans.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark import schemas as S
from lendspark.functions import rules
from lendspark.functions.dates import key_month, key_year
from lendspark.plans.history import default_onset
from lendspark.session import new_run_dir

NUMERIC_FEATURES = ["approved", "interest_rate", "term_months", "payment_count", "late_count", "principal_ratio",
                    "paid_ratio", "late_fee_ratio", "months_on_book", "months_since_payment"]
CATEGORICAL_FEATURES = ["LoanType", "Channel"]
SCORED = ["LoanID", "CustomerID", "LoanType", "Channel", "OutstandingPrincipal", "default_probability"]
#: Months that the model looks ahead.
HORIZON = 12


def _months(key: Column) -> Column:
    return key_year(key) * 12 + key_month(key)


def loan_features(fact_loan: DataFrame, fact_repayment: DataFrame, as_of: int) -> DataFrame:
    """Disbursed loans that still owe and aren't in default by their payments up to the date key ``as_of``.

    One row per loan with its attributes and payment history of that time.
    """
    late, missed = (F.count_if(F.col("PaymentStatus") == status) for status in ("Late", "Missed"))
    history = fact_repayment.where(F.col("PaymentDateKey") <= as_of).groupBy("LoanID").agg(
        F.count("*").alias("payments"), late.alias("late"), missed.alias("missed"), F.sum("PrincipalComponent").alias("principal"),
        F.sum("PaymentAmount").alias("paid"), F.sum("LateFee").alias("fees"), F.max("PaymentDateKey").alias("last"))
    disbursed, principal = F.col("DisbursedAmount"), rules.principal_paid(F.col("principal"))
    now = _months(F.lit(as_of))

    def number(column: Column) -> Column:
        return F.coalesce(column.cast("double"), F.lit(0.0))

    return (fact_loan.where((F.col("DisbursedAmount") > 0) & (F.col("DisbursementDateKey") <= as_of)).join(history, "LoanID", "left")
            .where(rules.still_owing(disbursed, principal) & ~rules.troubled(F.col("late"), F.col("missed")))
            .select("LoanID", "CustomerID", (disbursed - principal).cast(S.MONEY).alias("OutstandingPrincipal"),
                    *[F.coalesce(c, F.lit("unknown")).alias(c) for c in CATEGORICAL_FEATURES],
                    number(F.col("ApprovedAmount")).alias("approved"), number(F.col("InterestRate")).alias("interest_rate"),
                    number(F.col("LoanTermMonths")).alias("term_months"), number(F.col("payments")).alias("payment_count"),
                    number(F.col("late")).alias("late_count"), number(principal / disbursed).alias("principal_ratio"),
                    number(F.col("paid") / disbursed).alias("paid_ratio"), number(F.col("fees") / disbursed).alias("late_fee_ratio"),
                    number(now - _months(F.col("DisbursementDateKey"))).alias("months_on_book"),
                    number(now - _months(F.coalesce("last", "DisbursementDateKey"))).alias("months_since_payment")))


def training_rows(fact_loan: DataFrame, fact_repayment: DataFrame, as_of: int, until: int) -> DataFrame:
    """Features known at ``as_of``, and as ``label`` whether the loan was in default at some later day up to ``until``."""
    later = default_onset(fact_loan, fact_repayment.where(F.col("PaymentDateKey") <= until)).select("LoanID", F.lit(1.0).alias("label"))
    # A loan in the features was never in default before: its late and missed payments only grow in number.
    return (loan_features(fact_loan, fact_repayment, as_of).join(later, "LoanID", "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0))))


def propensity_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=c + "_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[c + "_idx" for c in CATEGORICAL_FEATURES],
                            outputCols=[c + "_vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + [c + "_vec" for c in CATEGORICAL_FEATURES],
                                outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            standardization=True, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def train(features: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    return propensity_pipeline(reg_param).fit(features)


def area_under_roc(model: PipelineModel, features: DataFrame) -> float:
    scored = model.transform(features)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``features`` reduced to the loan, with its estimated probability of default."""
    return model.transform(features).withColumn(
        "default_probability", vector_to_array("probability")[1]).select(*SCORED)


def default_propensity(fact_loan: DataFrame, fact_repayment: DataFrame, horizon: int = HORIZON, reg_param: float = 0.01) -> DataFrame:
    """Loans that are active today, with their probability of coming into default within ``horizon`` months.

    Today is the day of the last payment. The model learns from the loans as they
    were ``horizon`` months earlier. Without loans of both outcomes at that time there is no row.
    """
    today = fact_repayment.agg(F.max("PaymentDateKey")).first()[0] or 0
    earlier = today // 10000 * 12 + today // 100 % 100 - 1 - horizon
    as_of = earlier // 12 * 10000 + (earlier % 12 + 1) * 100 + today % 100
    spark = fact_loan.sparkSession
    path = new_run_dir(spark, "training")
    rows = training_rows(fact_loan, fact_repayment, as_of, today)
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    active = loan_features(fact_loan, fact_repayment, today)
    if rows.select("label").distinct().count() < 2:
        return active.withColumn("default_probability", F.lit(0.0)).select(*SCORED).limit(0)
    return score(train(rows, reg_param), active)
