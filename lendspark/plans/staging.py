"""Land the four feeds as typed staging tables and set aside rows staging cannot hold.

Staging keeps values exactly as given (no trimming or case folding), keeps
repeated rows, and replaces the previous snapshot on every run. A row is
rejected when a required value is missing, a text value is longer than its
column allows, or (for the text feeds) a present field does not parse as its
type. Rejected rows go to a quarantine table with the feed, the reasons and
the raw record as JSON, so staged plus rejected rows are exactly the input.

A record of a text feed with too few or too many fields is rejected whole, with
the reason ``MALFORMED_RECORD`` and its text as it stood in the file.

Classification is one projection over the feed. Landing writes staged and
rejected rows in a single pass, as two partitions (``outcome=staged`` and
``outcome=rejected``) of one folder per feed, so a feed is read once.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark import schemas as S
from lendspark.functions.parsing import parser_for, rewritten, strip_blanks
from lendspark.plans.runs import one_row
from lendspark.sources import MALFORMED, field_count, read_csv_feed

TEXT_FEEDS = ("disbursement", "repayment")
STAGED, REJECTED = "staged", "rejected"
MALFORMED_RECORD = "malformed record"


def fill_created_date(df: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Give a customer extract without a ``CreatedDate`` column the load time.

    A present column is kept as it is, NULLs included.
    """
    if "CreatedDate" in df.columns:
        return df
    return df.withColumn("CreatedDate", F.lit(load_ts.isoformat(sep=" ")).cast("timestamp_ntz"))


def _rules(feed: str, raw: dict[str, Column], ok: dict[str, Column]) -> list[tuple[str, str, Column]]:
    """(column, rule, broken) for every staging rule of a feed."""
    rules = [(c, "required", raw[c].isNull()) for c in S.REQUIRED[feed]]
    rules += [(c, "too_long", F.length(raw[c]) > n) for c, n in S.TEXT_LIMITS[feed].items()]
    if feed in TEXT_FEEDS:
        rules += [(c, "unparseable", ~ok[c]) for c in raw if c in ok]
    return rules


def _stripped(feed: str) -> dict[str, str]:
    """Names of the stripped-text helper columns of a text feed's typed fields."""
    if feed not in TEXT_FEEDS:
        return {}
    return {f.name: "_text_" + f.name for f in S.STAGING_SCHEMAS[feed].fields if f.dataType != S.StringType()}


def _with_stripped(df: DataFrame, feed: str) -> DataFrame:
    """Add each typed field's text without surrounding blanks, computed once per row."""
    helpers = _stripped(feed)
    if not helpers:
        return df
    return df.select(*df.columns, *[strip_blanks(F.col(c)).alias(h) for c, h in helpers.items()])


def _parse(df: DataFrame, feed: str) -> tuple[dict[str, Column], dict[str, Column], dict[str, Column]]:
    """Raw, parsed and parse-ok columns of a feed; text feeds need ``_with_stripped`` first."""
    schema = S.STAGING_SCHEMAS[feed]
    helpers = _stripped(feed)
    raw, value, ok = {}, {}, {}
    for field in schema.fields:
        raw[field.name] = F.col(field.name)
        if feed in TEXT_FEEDS:
            text = F.col(helpers[field.name]) if field.name in helpers else None
            parsed, parsed_ok = parser_for(field.dataType)(F.col(field.name), text)
            value[field.name] = parsed.cast(field.dataType)
            if field.name in helpers:
                ok[field.name] = parsed_ok
        else:
            value[field.name] = F.col(field.name).cast(field.dataType)
    return raw, value, ok


def classify(df: DataFrame, feed: str, *carried: str) -> DataFrame:
    """Typed staging columns plus ``reason`` (NULL when the row stages), ``record`` and the ``carried`` columns.

    ``record`` is the raw row as JSON, or the text of a malformed record, kept only for rejected rows.
    """
    if feed not in S.STAGING_SCHEMAS:
        raise ValueError(f"unknown feed {feed!r}")
    df = _with_stripped(df, feed)
    raw, value, ok = _parse(df, feed)
    # concat_ws skips NULLs, so only broken rules contribute; plain
    # expressions keep the projection inside whole-stage code generation.
    broken = F.concat_ws("; ", *[F.when(pred, F.lit(f"{rule}:{col}")) for col, rule, pred in _rules(feed, raw, ok)])
    reason = F.when(broken != "", broken)
    record = F.to_json(F.struct(*[raw[c] for c in raw]))
    if MALFORMED in df.columns:
        reason = F.when(F.col(MALFORMED).isNotNull(), F.lit(MALFORMED_RECORD)).otherwise(reason)
        record = F.coalesce(MALFORMED, record)
    return (df.select(*[value[c].alias(c) for c in value],
                      reason.alias("reason"), record.alias("_record"), *carried)
            .withColumn("record", F.when(F.col("reason").isNotNull(), F.col("_record")))
            .drop("_record"))


def staged(classified: DataFrame, feed: str) -> DataFrame:
    """The rows that stage, in the staging schema."""
    return classified.where(F.col("reason").isNull()).select(*S.STAGING_SCHEMAS[feed].fieldNames())


def rejected(classified: DataFrame, feed: str) -> DataFrame:
    """Quarantine rows: feed, reason and the raw record."""
    return classified.where(F.col("reason").isNotNull()).select(
        F.lit(feed).alias("feed"), "reason", "record")


def stage(df: DataFrame, feed: str) -> DataFrame:
    """The staged rows of a feed, computed without writing."""
    return staged(classify(df, feed), feed)


def _with_outcome(classified: DataFrame, feed: str) -> DataFrame:
    outcome = F.when(F.col("reason").isNull(), F.lit(STAGED)).otherwise(F.lit(REJECTED))
    return classified.withColumn("feed", F.lit(feed)).withColumn("outcome", outcome)


def land(classified: DataFrame, feed: str, staging_root: str) -> str:
    """Write one feed's staged and rejected rows in one pass, replacing the previous snapshot.

    Returns the feed's folder; ``staging_table`` and ``quarantine_table`` read it.
    """
    path = f"{staging_root.rstrip('/')}/{feed}"
    _with_outcome(classified, feed).write.mode("overwrite").partitionBy("outcome").parquet(path)
    return path


def land_extracts(classified: DataFrame, feed: str, staging_root: str, append: bool) -> None:
    """Write dated extracts, told apart by the column ``extract_date``.

    The first ones replace the feed's staging; later ones are appended and leave the
    others as they are. An extract that is appended again replaces itself, so a retry adds nothing twice.
    """
    (_with_outcome(classified, feed).write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if append else "static")
     .partitionBy("extract_date", "outcome").parquet(f"{staging_root.rstrip('/')}/{feed}"))


def extract_counts(spark: SparkSession, staging_root: str, feed: str) -> DataFrame:
    """Staged and rejected rows of each extract of a feed, and the rows in the staging table after it."""
    rows = spark.read.parquet(f"{staging_root.rstrip('/')}/{feed}").select(F.col("extract_date").cast("date"), "outcome")
    so_far = Window.orderBy("extract_date")  # one row for each extract
    return (rows.groupBy("extract_date")
            .agg(F.count_if(F.col("outcome") == STAGED).alias("staged_rows"), F.count_if(F.col("outcome") == REJECTED).alias("rejected_rows"))
            .select(F.lit(feed).alias("table_name"), "extract_date", "staged_rows", "rejected_rows",
                    F.sum("staged_rows").over(so_far).alias("total_rows")))


def land_csv(spark: SparkSession, files: dict[str, str], staging_root: str) -> DataFrame:
    """Land text feeds from their CSV files (feed name to path); returns the malformed records, which are in quarantine."""
    parts = []
    for feed, path in files.items():
        land(classify(read_csv_feed(spark, path, S.STAGING_SCHEMAS[feed]), feed), feed, staging_root)
        parts.append(quarantine_table(spark, staging_root, feed).where(F.col("reason") == MALFORMED_RECORD))
    return functools.reduce(DataFrame.unionByName, parts).select("feed", field_count(F.col("record")).alias("field_count"), "record")


REPAIRS = S.struct(("path", S.StringType()), ("at", S.TimestampNTZType()))


def _repairs(spark: SparkSession, staging_root: str, feed: str) -> list[str]:
    """Folders of the finished repairs of a feed's quarantine, oldest first. A new snapshot removes them."""
    try:
        log = spark.read.schema(REPAIRS).parquet(f"{staging_root.rstrip('/')}/{feed}/_repairs/log")
        return [r["path"] for r in log.orderBy("at", "path").collect()]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise


def _outcome(spark: SparkSession, staging_root: str, feed: str, outcome: str) -> DataFrame:
    """Rows of one outcome: what repairs staged adds to the staging table, and the last repair left the current quarantine."""
    schema = S.struct(*[(f.name, f.dataType) for f in S.STAGING_SCHEMAS[feed].fields], ("reason", S.StringType()),
                      ("record", S.StringType()), ("feed", S.StringType()), ("outcome", S.StringType()))
    folders = [f"{staging_root.rstrip('/')}/{feed}", *_repairs(spark, staging_root, feed)]
    tables = [spark.read.schema(schema).parquet(path).select(schema.fieldNames()).where(F.col("outcome") == outcome)
              for path in (folders if outcome == STAGED else folders[-1:])]
    return functools.reduce(DataFrame.union, tables)


def reprocess_quarantine(spark: SparkSession, staging_root: str, feed: str) -> DataFrame:
    """Return quarantined rows of a text feed to staging once their amounts, dates and statuses are rewritten.

    Returns these rows. The others stay in quarantine with their reason and raw
    record. Both are written to a new folder, which one line in a log then puts
    into effect, so a row is never in both tables, nor in none, wherever a run stops.
    """
    schema = S.struct(*[(f.name, S.StringType()) for f in S.STAGING_SCHEMAS[feed].fields], (MALFORMED, S.StringType()))
    left = quarantine_table(spark, staging_root, feed).select(F.col("reason").alias("_reason"), F.col("record").alias("_raw"))
    malformed = F.col("_reason") == MALFORMED_RECORD
    fields = left.withColumn("_fields", F.when(~malformed, F.from_json("_raw", schema))).select(
        *[rewritten(F.col(f"_fields.{f.name}"), f.name, f.dataType).alias(f.name) for f in S.STAGING_SCHEMAS[feed].fields],
        F.when(malformed, F.col("_raw")).alias(MALFORMED), "_reason", "_raw")
    still = F.col("reason").isNotNull()
    judged = classify(fields, feed, "_reason", "_raw").withColumn("record", F.when(still, F.col("_raw"))).withColumn(
        "reason", F.when(still, F.col("_reason"))).drop("_reason", "_raw")
    folder = f"{staging_root.rstrip('/')}/{feed}/_repairs"
    path = f"{folder}/{uuid.uuid4().hex}"
    _with_outcome(judged, feed).write.partitionBy("outcome").parquet(path)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    one_row(spark, REPAIRS, path, now).write.mode("append").parquet(f"{folder}/log")
    done = spark.read.schema(_with_outcome(judged, feed).schema).parquet(path)
    return done.where(F.col("outcome") == STAGED).select(S.STAGING_SCHEMAS[feed].fieldNames())


def staging_table(spark: SparkSession, staging_root: str, feed: str) -> DataFrame:
    """The staged rows of a landed feed."""
    return _outcome(spark, staging_root, feed, STAGED).select(*S.STAGING_SCHEMAS[feed].fieldNames())


def quarantine_table(spark: SparkSession, staging_root: str, feed: str) -> DataFrame:
    """The rejected rows of a landed feed."""
    return _outcome(spark, staging_root, feed, REJECTED).select("feed", "reason", "record")


def landed_counts(spark: SparkSession, staging_root: str, feed: str) -> DataFrame:
    """staged_rows and rejected_rows of a landed feed, from the written files."""
    schema = S.STAGING_SCHEMAS[feed]
    df = (spark.read.schema(S.struct(*[(f.name, f.dataType) for f in schema.fields],
                                     ("reason", S.StringType()), ("record", S.StringType()),
                                     ("outcome", S.StringType())))
          .parquet(f"{staging_root.rstrip('/')}/{feed}").select("outcome"))
    return df.agg(
        F.lit(feed).alias("table_name"),
        F.count_if(F.col("outcome") == STAGED).cast("bigint").alias("staged_rows"),
        F.count_if(F.col("outcome") == REJECTED).cast("bigint").alias("rejected_rows"),
    )


def feed_column_violations(df: DataFrame, feed: str) -> DataFrame:
    """Per (column, rule), the raw rows that break a staging rule of the feed.

    One global aggregate over the feed (a partial count per task, then one
    final row), unpivoted into one row per broken rule.
    """
    df = _with_stripped(df, feed)
    raw, _, ok = _parse(df, feed)
    rules = _rules(feed, raw, ok)
    counts = df.agg(*[F.count_if(pred).alias(f"r{i}") for i, (_, _, pred) in enumerate(rules)])
    cells = F.array(*[F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                               F.col(f"r{i}").cast("bigint").alias("violation_count"))
                      for i, (col, rule, _) in enumerate(rules)])
    return (counts.select(F.explode(cells).alias("v"))
            .select(F.lit(feed).alias("feed"), "v.column_name", "v.rule", "v.violation_count")
            .where(F.col("violation_count") > 0))
