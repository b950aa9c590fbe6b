"""Readers for the extracts, feeds and published tables.

Every reader declares its schema, so nothing is inferred. Text records with too
few or too many fields are told apart, not padded or cut, and Parquet extracts
are read only if their own columns include the declared ones.
Parquet scans keep Catalyst's column pruning and filter pushdown; the JDBC
reader splits the extract into parallel range queries on a numeric column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendspark import schemas as S

# Declared schema of each table the jobs read, by table name.
TABLE_SCHEMAS: dict[str, StructType] = {
    "customer_source": S.SRC_CUSTOMER,
    "origination_source": S.SRC_ORIGINATION,
    "disbursement_file": S.DISBURSEMENT_FEED,
    "repayment_file": S.REPAYMENT_FEED,
    "run_events": S.RUN_EVENTS,
    "warehouse_customer": S.DIM_CUSTOMER,
    "warehouse_loan": S.FACT_LOAN,
    "warehouse_repayment": S.FACT_REPAYMENT,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table ``<folder>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class MissingColumnsError(ValueError):
    """An extract lacks declared columns, which Spark would read as NULL."""


def missing_columns(spark: SparkSession, path: str, schema: StructType) -> list[str]:
    """Declared columns that a Parquet extract lacks, in schema order; further columns and their order don't matter."""
    own = {c.lower() for c in spark.read.option("mergeSchema", "false").parquet(path).columns}
    return [c for c in schema.fieldNames() if c.lower() not in own]


def read_parquet_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one extract delivered as Parquet; raises ``MissingColumnsError`` if it lacks a declared column."""
    missing = missing_columns(spark, path, schema)
    if missing:
        raise MissingColumnsError(f"{path} lacks {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


#: Holds the whole text of a record with too few or too many fields, else NULL.
MALFORMED = "_malformed"


def read_csv_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a text feed: header row, commas, every field as text, plus ``MALFORMED``.

    Fields stay strings so that staging can parse them itself and set aside
    the rows that do not parse, instead of the reader dropping or failing them.
    An empty field reads as NULL. A field in quotation marks may hold commas, line
    breaks and doubled quotation marks; a file is therefore read by one task, so
    large feeds should arrive as several files.
    """
    text_schema = S.struct(*[(f.name, S.StringType()) for f in schema.fields], (MALFORMED, S.StringType()))
    return (spark.read.schema(text_schema)
            .option("header", "true")
            .option("enforceSchema", "false")
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", MALFORMED)
            .option("multiLine", "true")
            .option("lineSep", "\n")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def field_count(record: Column) -> Column:
    """Fields of a CSV record: its commas outside quotation marks, and one."""
    bare = F.regexp_replace(record, '"[^"]*"', "")
    return (F.char_length(bare) - F.char_length(F.replace(bare, F.lit(","), F.lit(""))) + 1).cast("int")


def files_identity(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files below the paths; equal as long as none changes."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    row = files.select(F.xxhash64("path", "length", "modificationTime").alias("file")).agg(
        F.count("*").alias("n"), F.bit_xor("file").alias("all")).first()
    return f"{row['n']}-{row['all'] or 0:x}"


def read_jdbc(spark: SparkSession, url: str, table: str, schema: StructType,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Full extract of a database table, read in parallel range slices.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    queries over disjoint ranges of that column (rows outside the bounds land
    in the first and last slice, so nothing is lost). The result is cast to the
    declared schema so that database type quirks do not leak into staging.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    by_upper = {c.upper(): c for c in df.columns}
    return df.select(*[df[by_upper[f.name.upper()]].cast(f.dataType).alias(f.name)
                       for f in schema.fields])
