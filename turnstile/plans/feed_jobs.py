"""Jobs over the raw feeds: loading, rejects, load quality, delivery history and upserts.

Each is a function of (spark, data folder). Jobs whose work includes writing a
table write it below the session's shared checkpoint folder
(spark.checkpoint.dir), one fresh folder per run, and return the table read
back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import cleaning
from turnstile.operators import deliveries as dv
from turnstile.operators import selection as sl
from turnstile.plans.feeds import Feeds
from turnstile.session import work_folder
from turnstile.sources import feeds as src
from turnstile.sources import sinks
from turnstile.sources.current_table import CurrentTable


def _reorder(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.select(*columns)


# --- loading --------------------------------------------------------------------

def load_games(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the game feed and write it partitioned by year; returns the written table."""
    out = f"{work_folder(spark, 'load_games')}/games"
    clean = Feeds(spark, folder).games()
    sinks.write_table(clean, out, ("year",))
    return _reorder(spark.read.schema(clean.schema).parquet(out), cleaning.GAME_COLUMNS)


def load_media(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the article feed and write it partitioned by month; returns the written table."""
    out = f"{work_folder(spark, 'load_media')}/articles"
    clean = Feeds(spark, folder).media()
    sinks.write_table(clean, out, ("month",))
    return _reorder(spark.read.schema(clean.schema).parquet(out), cleaning.MEDIA_COLUMNS)


def load_search_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the search-interest export and write it; returns the written table."""
    out = f"{work_folder(spark, 'load_search_trends')}/trends"
    sinks.write_table(Feeds(spark, folder).trends(), out)
    return _reorder(spark.read.parquet(out), cleaning.TREND_COLUMNS)


def _write_quarantine(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    out = f"{work_folder(spark, job)}/quarantine"
    sinks.write_table(df, out)
    return _reorder(spark.read.parquet(out), tuple(df.columns))


def quarantine_games(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected game rows with the first rule they break, written as the quarantine table."""
    return _write_quarantine(spark, "quarantine_games", cleaning.quarantine_games(Feeds(spark, folder).games_raw()))


def quarantine_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles without a usable publication time, written as the quarantine table."""
    return _write_quarantine(spark, "quarantine_articles", cleaning.quarantine_media(Feeds(spark, folder).media_raw()))


def quarantine_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Search rows with a bad month or value, written as the quarantine table."""
    return _write_quarantine(spark, "quarantine_trends", cleaning.quarantine_trends(Feeds(spark, folder).trends_raw()))


def load_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept and rejected per reason for each raw feed, with shares."""
    f = Feeds(spark, folder)
    return cleaning.load_quality_report(f.games_raw(), f.media_raw(), f.trends_raw())


# --- delivery history ---------------------------------------------------------------

def late_game_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Clean game deliveries that arrived more than 30 days after the game."""
    return dv.late_game_deliveries(Feeds(spark, folder).games(), 30)


def late_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Clean articles fetched more than 30 days after publication."""
    return dv.late_articles(Feeds(spark, folder).media(), 30)


def duplicate_deliveries_report(spark: SparkSession, folder: str) -> DataFrame:
    """Game ids delivered more than once, with their versions and attendance texts."""
    return dv.duplicate_deliveries_report(Feeds(spark, folder).games_raw())


def duplicate_articles_report(spark: SparkSession, folder: str) -> DataFrame:
    """Article ids fetched more than once, with how their copies differ."""
    return dv.duplicate_articles_report(Feeds(spark, folder).media_raw())


def corrections_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Games whose attendance changed between their first and latest clean delivery."""
    return dv.corrections_audit(Feeds(spark, folder).games())


def game_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each game with the time span it held, written as the history table."""
    out = f"{work_folder(spark, 'game_history')}/history"
    history = dv.game_history(Feeds(spark, folder).games_raw())
    sinks.write_table(history, out)
    return spark.read.schema(history.schema).parquet(out)


# --- current tables ------------------------------------------------------------------

def games_table(spark: SparkSession, root: str) -> CurrentTable:
    """The current games table at `root`: one clean row per game_id, latest delivery winning."""
    return CurrentTable(spark, root, "game_id", "ingested_at", src.GAMES_RAW_SCHEMA, cleaning.load_games)


def articles_table(spark: SparkSession, root: str) -> CurrentTable:
    """The current articles table at `root`: one clean row per id, latest fetch winning."""
    return CurrentTable(spark, root, "id", "fetched_at", src.MEDIA_RAW_SCHEMA, cleaning.load_media)


def upsert_games(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered game records into a fresh current games table; returns that table."""
    table = games_table(spark, work_folder(spark, "upsert_games"))
    table.merge(Feeds(spark, folder).games_raw())
    return _reorder(table.current(), cleaning.GAME_COLUMNS)


def upsert_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the fetched articles into a fresh current articles table; returns that table."""
    table = articles_table(spark, work_folder(spark, "upsert_articles"))
    table.merge(Feeds(spark, folder).media_raw())
    return _reorder(table.current(), cleaning.MEDIA_COLUMNS)


def export_clean_games(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean games as header CSV, one folder per year, and read them back by header name."""
    out = f"{work_folder(spark, 'export_clean_games')}/games_csv"
    clean = Feeds(spark, folder).games()
    sinks.write_csv(clean, out, ("year",))
    return sinks.read_csv(spark, out, clean.schema)


# What analyses of teams and attendance alone need not read.
VENUE_AND_TYPE = ("game_type", "city", "state", "arena")


def current_eligible_games(spark: SparkSession, folder: str, without: tuple[str, ...] = ()) -> DataFrame:
    """Current games (latest delivery per game) without all-star sides; lazy, nothing written."""
    return sl.eligible(dv.current_games(Feeds(spark, folder).games_raw(), without))


def late_delivery_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, eligible games' mean attendance as first delivered beside the current view."""
    raw = Feeds(spark, folder).games_raw()
    return dv.delivery_impact(sl.eligible(dv.first_delivered_games(raw, VENUE_AND_TYPE)),
                              sl.eligible(dv.current_games(raw, VENUE_AND_TYPE)))
