"""Cleaning of the three raw feeds into typed, dated tables, plus their rejects.

Each feed has one set of parse expressions (`*_parts`) that reads every
text cell and names the first rule a row breaks (NULL when it passes). Clean
tables and quarantine tables are complementary filters over those same
expressions, so together they account for every input row exactly once. All of it is a scan, a projection
and a filter: one stage, no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import calendar as cal
from turnstile.functions import parsing as p
from turnstile.sources.feeds import GAMES_RAW_SCHEMA, MEDIA_RAW_SCHEMA, TRENDS_RAW_SCHEMA

GAME_COLUMNS = (
    "game_id", "year", "game_date", "month", "day_of_week", "month_name", "game_type",
    "home_team", "away_team", "city", "state", "arena", "attendance", "ingested_at",
)
MEDIA_COLUMNS = ("id", "published_at", "title", "media_name", "url", "mentions", "month", "fetched_at")
TREND_COLUMNS = ("period", "term", "geo", "interest")

RAW_GAME_COLUMNS = tuple(f.name for f in GAMES_RAW_SCHEMA.fields)
RAW_MEDIA_COLUMNS = tuple(f.name for f in MEDIA_RAW_SCHEMA.fields)
RAW_TREND_COLUMNS = tuple(f.name for f in TRENDS_RAW_SCHEMA.fields)


def with_parsed(raw: DataFrame, parsed: dict[str, Column]) -> DataFrame:
    """`raw` plus the `parsed` values, each computed once per row.

    Catalyst moves a filter below the projection that defines its columns by
    copying their expressions into it, so filtering on a parsed value would
    parse every row once per condition and again for the output. A one-row
    `inline` generator is a boundary filters on its output cannot cross: the
    parsed values are computed once, while filters on raw columns (teams,
    game type) still reach the file scan and skip parsing rows they drop.
    """
    return raw.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in parsed.items()]))))


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check, NULL when all pass."""
    expr = None
    for name, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


# --- games ------------------------------------------------------------------

def game_parts() -> dict[str, Column]:
    """Parsed attendance and date parts of raw game rows, as expressions."""
    attendance = p.parse_number(F.col("attendance"))
    year_num = p.parse_number(F.col("year"))
    day_num = p.parse_number(F.col("day"))
    month_num = p.parse_month(F.col("month"))
    game_date = p.date_from_parts(p.truncate_to_int(year_num), month_num, p.truncate_to_int(day_num))
    reason = _first_failure([
        ("attendance", attendance.isNotNull()),
        ("year", year_num.isNotNull()),
        ("month", month_num.isNotNull()),
        ("day", day_num.isNotNull()),
        ("date", game_date.isNotNull()),
    ])
    return {"attendance": attendance, "game_date": game_date, "reason": reason}


GAME_DETAILS = ("game_type", "home_team", "away_team", "city", "state", "arena")


def clean_game_columns(game_date: Column, attendance: Column, details: Sequence[str] = GAME_DETAILS) -> list[Column]:
    return [
        F.col("game_id"),
        F.year(game_date).alias("year"),
        game_date.alias("game_date"),
        cal.month_start(game_date).alias("month"),
        cal.weekday_name(game_date).alias("day_of_week"),
        cal.month_label(game_date).alias("month_name"),
        *[F.col(c) for c in details],
        attendance.alias("attendance"),
        F.col("ingested_at"),
    ]


def mark_games(raw: DataFrame) -> DataFrame:
    """Every raw game row with the columns of `load_games`, and whether that keeps it (usable)."""
    parts = game_parts()
    staged = with_parsed(raw, {"_attendance": parts["attendance"], "_game_date": parts["game_date"]})
    # A real date implies numeric year and day and a valid month, so two tests suffice.
    usable = F.col("_attendance").isNotNull() & F.col("_game_date").isNotNull()
    return staged.select(*clean_game_columns(F.col("_game_date"), F.col("_attendance"),
                                             [c for c in GAME_DETAILS if c in raw.columns]), usable.alias("usable"))


def load_games(raw: DataFrame) -> DataFrame:
    """Clean games: rows with a numeric attendance and a real calendar date.

    Year and day are truncated toward zero; the month may be a number or an
    English name. Derived: game_date, year, month (first of month),
    day_of_week, month_name. Other columns pass through untouched, and those of
    GAME_DETAILS that `raw` lacks stay out; repeated rows and repeated game ids
    are kept.
    """
    return mark_games(raw).where("usable").drop("usable")


def quarantine_games(raw: DataFrame) -> DataFrame:
    """Raw game rows that cleaning rejects, unchanged, with the first failing rule."""
    staged = with_parsed(raw, {"reason": game_parts()["reason"]})
    return staged.where(F.col("reason").isNotNull()).select(*RAW_GAME_COLUMNS, "reason")


# --- articles ----------------------------------------------------------------

ARTICLE_DETAILS = ("title", "media_name", "url")


def parse_media(raw: DataFrame) -> DataFrame:
    """Raw articles with their publication time, `published_at`, in place of its text; NULL if that is unusable."""
    return with_parsed(raw, {"published_at": p.parse_timestamp(F.col("publish_date"))}).drop("publish_date")


def load_media(raw: DataFrame) -> DataFrame:
    """Clean articles: rows with a valid publication time, each counted as one mention.

    published_at is the wall-clock time as written (offsets ignored); month is
    the first day of its month. Other columns pass through untouched, and those
    of ARTICLE_DETAILS that `raw` lacks stay out. `raw` may also come from `parse_media`.
    """
    parsed = raw if "published_at" in raw.columns else parse_media(raw)
    published = F.col("published_at")
    return parsed.where(published.isNotNull()).select(
        "id",
        published,
        *[c for c in ARTICLE_DETAILS if c in raw.columns],
        F.lit(1).alias("mentions"),
        cal.month_start(published).alias("month"),
        "fetched_at",
    )


def quarantine_media(raw: DataFrame) -> DataFrame:
    """Raw article rows without a usable publication time, reason 'publish_date'."""
    staged = with_parsed(raw, {"_published": p.parse_timestamp(F.col("publish_date"))})
    return staged.where(F.col("_published").isNull()).select(*RAW_MEDIA_COLUMNS, F.lit("publish_date").alias("reason"))


# --- search interest ------------------------------------------------------------

def trend_parts() -> dict[str, Column]:
    period = p.parse_period(F.col("month"))
    interest = p.parse_number(F.col("value"))
    reason = _first_failure([("month", period.isNotNull()), ("value", interest.isNotNull())])
    return {"period": period, "interest": interest, "reason": reason}


def load_search_trends(raw: DataFrame) -> DataFrame:
    """Clean search rows: a valid month key and a numeric value; repeats kept."""
    parts = trend_parts()
    staged = with_parsed(raw, {"_period": parts["period"], "_interest": parts["interest"]})
    keep = F.col("_period").isNotNull() & F.col("_interest").isNotNull()
    return staged.where(keep).select(F.col("_period").alias("period"), "term", "geo",
                                     F.col("_interest").alias("interest"))


def quarantine_trends(raw: DataFrame) -> DataFrame:
    """Raw search rows with a bad month ('month') or a non-numeric value ('value')."""
    staged = with_parsed(raw, {"reason": trend_parts()["reason"]})
    return staged.where(F.col("reason").isNotNull()).select(*RAW_TREND_COLUMNS, "reason")


# --- load quality -------------------------------------------------------------

def load_quality_report(games_raw: DataFrame, media_raw: DataFrame, trends_raw: DataFrame) -> DataFrame:
    """Rows kept ('ok') and rejected per reason, per raw table, with each reason's share.

    Each table is reduced to a handful of (reason, count) rows by a partially
    aggregated group-by before anything is combined.
    """
    published = p.parse_timestamp(F.col("publish_date"))

    def counts(name: str, df: DataFrame, reason: Column) -> DataFrame:
        return (df.select(F.coalesce(reason, F.lit("ok")).alias("reason"))
                .groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table_name"), "reason", "rows"))

    per_reason = (
        counts("game_attendance", games_raw, game_parts()["reason"])
        .unionByName(counts("media_articles", media_raw, F.when(published.isNull(), F.lit("publish_date"))))
        .unionByName(counts("search_interest", trends_raw, trend_parts()["reason"]))
    )
    # The window runs over a few rows per table, never over input rows.
    total = F.sum("rows").over(Window.partitionBy("table_name"))
    return per_reason.select("table_name", "reason", "rows", (F.col("rows") / total).alias("share"))
