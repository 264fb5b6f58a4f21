"""Readers for the three raw feeds: game deliveries, fetched articles, search-interest exports.

Feeds arrive as header CSV files or as Parquet tables. Either way, columns are
bound by name (never by position), every value column is kept as text, and the
result has a fixed raw schema so the cleaning step sees the same shape from any
source. A missing required column stops the job with an error naming it; a
missing or unreadable input gives an empty typed table and a warning, so one
absent feed does not take down the whole dashboard.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEXT = T.StringType()

GAMES_RAW_SCHEMA = T.StructType(
    [T.StructField("game_id", T.LongType())]
    + [T.StructField(c, _TEXT) for c in (
        "year", "month", "day", "game_type", "home_team", "away_team",
        "city", "state", "arena", "attendance")]
    + [T.StructField("ingested_at", T.TimestampNTZType())]
)
GAMES_REQUIRED = ("year", "month", "day", "attendance")

MEDIA_RAW_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, _TEXT) for c in ("publish_date", "title", "media_name", "url")]
    + [T.StructField("fetched_at", T.TimestampNTZType())]
)
MEDIA_REQUIRED = ("publish_date",)

TRENDS_RAW_SCHEMA = T.StructType([T.StructField(c, _TEXT) for c in ("month", "term", "geo", "value")])
TRENDS_REQUIRED = ("month", "value")

# Header names of the dashboard's game CSV export, mapped to the feed's column names.
DASHBOARD_GAME_HEADERS = {
    "Year": "year", "Month": "month", "Day": "day", "Game Type": "game_type",
    "Home Team": "home_team", "Away Team": "away_team", "City": "city",
    "State": "state", "Arena": "arena", "Attendance": "attendance",
}

# Tokens that exports write for a missing cell; read as NULL from CSV.
CSV_MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


class MissingColumnError(ValueError):
    """A feed lacks a column the cleaning rules need."""


def _read(spark: SparkSession, path: str, fmt: str, multi_line: bool) -> DataFrame:
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    return spark.read.format(fmt).load(path)


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "csv" if path.rstrip("/").lower().endswith(".csv") else "parquet"


def bind_by_name(
    df: DataFrame,
    schema: T.StructType,
    required: tuple[str, ...],
    rename: Mapping[str, str] | None = None,
    fill: Mapping[str, object] | None = None,
) -> DataFrame:
    """Project `df` onto `schema` by column name.

    `rename` maps source header names to schema names. Required columns must
    be present (exact, case-sensitive match) or MissingColumnError is raised;
    other absent columns become NULL, or the literal given in `fill`. Text
    columns keep their text; typed columns are converted leniently.
    """
    if rename:
        df = df.withColumnsRenamed({k: v for k, v in rename.items() if k in df.columns})
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"input lacks required column(s): {', '.join(missing)}")
    fill = fill or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            src = F.col(f"`{field.name}`")
            cols.append((src if df.schema[field.name].dataType == field.dataType
                         else src.try_cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(fill.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _null_missing_tokens(df: DataFrame, schema: T.StructType) -> DataFrame:
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({
        c: F.when(~F.col(c).isin(*CSV_MISSING_TOKENS), F.col(c)) for c in text
    })


def read_feed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: tuple[str, ...],
    fmt: str | None = None,
    multi_line: bool = False,
    rename: Mapping[str, str] | None = None,
    fill: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read one raw feed into `schema`; fail soft on a missing or unreadable input."""
    fmt = _format_of(path, fmt)
    try:
        df = _read(spark, path, fmt, multi_line)
        # Touch the schema now so a missing path or a broken file surfaces here, not at the first action.
        _ = df.columns
    except (AnalysisException, Py4JJavaError) as exc:
        if isinstance(exc, Py4JJavaError) and "CANNOT_READ_FILE_FOOTER" not in str(exc):
            raise  # the cluster failed, not the file
        warnings.warn(f"could not read {path!r}: {exc.getMessage() if hasattr(exc, 'getMessage') else exc}",
                      stacklevel=2)
        return spark.createDataFrame([], schema)
    bound = bind_by_name(df, schema, required, rename, fill)
    return _null_missing_tokens(bound, schema) if fmt == "csv" else bound


def read_games(spark: SparkSession, path: str, fmt: str | None = None,
               rename: Mapping[str, str] | None = None) -> DataFrame:
    """Raw game deliveries: one row per delivered game record."""
    return read_feed(spark, path, GAMES_RAW_SCHEMA, GAMES_REQUIRED, fmt, rename=rename)


def read_media(spark: SparkSession, path: str, fmt: str | None = None,
               rename: Mapping[str, str] | None = None) -> DataFrame:
    """Raw fetched articles; CSV titles may hold quoted newlines."""
    return read_feed(spark, path, MEDIA_RAW_SCHEMA, MEDIA_REQUIRED, fmt, multi_line=True, rename=rename)


def read_trends(spark: SparkSession, path: str, fmt: str | None = None, value_col: str = "value",
                month_col: str = "month") -> DataFrame:
    """Raw search-interest export.

    `value_col` names the interest column (an export names it after its search
    term). When the export has no `term` column, the value column's header is
    used as the term, so a single-series export still names its series.
    """
    rename = {value_col: "value", month_col: "month"} if (value_col, month_col) != ("value", "month") else None
    return read_feed(spark, path, TRENDS_RAW_SCHEMA, TRENDS_REQUIRED, fmt,
                     rename=rename, fill={"term": value_col})


def table_path(folder: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"
