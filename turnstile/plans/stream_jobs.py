"""Catch-up runs of the streaming jobs over a data folder's feeds.

Each run streams the feed table from the start into fresh output and
checkpoint folders below the shared checkpoint folder, waits until everything
available is processed, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import cleaning
from turnstile.plans.feed_jobs import articles_table, games_table
from turnstile.plans.feeds import GAMES_TABLE, MEDIA_TABLE
from turnstile.session import work_folder
from turnstile.sources.feeds import table_path
from turnstile.streaming import jobs as sj


def stream_game_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the game feed as a stream, appending clean rows and quarantining rejects."""
    root = work_folder(spark, "stream_game_ingest")
    sj.ingest_games(spark, table_path(folder, GAMES_TABLE), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return sj.read_ingested(spark, f"{root}/out", "clean")


def stream_current_games(spark: SparkSession, folder: str) -> DataFrame:
    """The current games table kept up to date from the delivery stream."""
    root = work_folder(spark, "stream_current_games")
    sj.current_games(spark, table_path(folder, GAMES_TABLE), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return games_table(spark, f"{root}/table").current().select(*cleaning.GAME_COLUMNS)


def stream_monthly_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Running monthly game counts and mean attendance from the game stream."""
    root = work_folder(spark, "stream_monthly_attendance")
    sj.monthly_attendance(spark, table_path(folder, GAMES_TABLE), f"{root}/table",
                          f"{root}/checkpoint").awaitTermination()
    return sj.read_running(spark, f"{root}/table", ["month"], "games")


def stream_monthly_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Running article counts per month and outlet from the article stream."""
    root = work_folder(spark, "stream_monthly_mentions")
    sj.monthly_mentions(spark, table_path(folder, MEDIA_TABLE), f"{root}/table",
                        f"{root}/checkpoint").awaitTermination()
    return sj.read_running(spark, f"{root}/table", ["month", "media_name"], "mentions")


def stream_current_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The current articles table (latest fetch per id) kept up to date from the article stream."""
    root = work_folder(spark, "stream_current_articles")
    sj.current_articles(spark, table_path(folder, MEDIA_TABLE), f"{root}/table",
                        f"{root}/checkpoint").awaitTermination()
    return articles_table(spark, f"{root}/table").current().select(*cleaning.MEDIA_COLUMNS)
