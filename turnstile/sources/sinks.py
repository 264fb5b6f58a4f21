"""Table writers: partitioned Parquet tables and header CSV exports that read back without loss."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marks a quoted empty field while reading, so an empty string reads back as "" and an
# unquoted empty field (how NULL is written) as NULL. A cell that holds nothing but marks
# is written with one more, which reading takes off again.
EMPTY_MARK = "\u0001"
_ONLY_MARKS = f"^{EMPTY_MARK}+$"

# Timestamps are written with all six fraction digits so they read back exactly.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Values are quoted only when needed: an empty string is written "" and a NULL as an
    # unquoted empty field, so the two stay apart.
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def _gathered(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Rows of one partition value in few tasks, so few files; adaptive execution splits a large value again."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Write `df` to `path`; rewriting replaces only the partitions present in `df`."""
    writer = _gathered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Header CSV, one folder per partition value; rewriting replaces only the folders written.

    Commas, quotes and newlines are quoted, leading and trailing blanks are
    kept, and an empty string stays distinct from NULL.
    """
    marked = {c: F.when(F.col(f"`{c}`").rlike(_ONLY_MARKS), F.concat(F.col(f"`{c}`"), F.lit(EMPTY_MARK))).otherwise(F.col(f"`{c}`"))
              for c, t in df.dtypes if t == "string" and c not in partition_by}
    writer = _gathered(df.withColumns(marked), partition_by).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").options(**_CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a `write_csv` folder back by header name, converting each column to `schema`'s type.

    A folder without files, as an empty partitioned table leaves it, is an empty table.
    """
    try:
        raw = (spark.read.options(**_CSV_OPTIONS).option("multiLine", "true")
               .option("emptyValue", EMPTY_MARK).option("inferSchema", "false").csv(path))
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema)
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if raw.schema[field.name].dataType == T.StringType():
            c = F.when(c.rlike(_ONLY_MARKS), F.substring(c, 2, 2**31 - 1)).otherwise(c)
        if isinstance(field.dataType, T.TimestampNTZType):
            c = F.to_timestamp_ntz(c, F.lit(CSV_TIMESTAMP_FORMAT))
        elif raw.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols)
