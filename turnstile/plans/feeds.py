"""The three feeds of one data folder, raw and clean, as lazy DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnstile.operators import cleaning
from turnstile.sources import feeds as src
from turnstile.sources import sinks

GAMES_TABLE = "game_attendance"
MEDIA_TABLE = "media_articles"
TRENDS_TABLE = "search_interest"


@dataclass
class Feeds:
    """Readers for a folder holding game_attendance, media_articles and search_interest tables.

    With `clean`, a folder of clean tables named games, articles and trends, the
    clean feeds come from there and no text is parsed again.
    """

    spark: SparkSession
    folder: str
    clean: str | None = None

    def path(self, table: str) -> str:
        return src.table_path(self.folder, table)

    def games_raw(self) -> DataFrame:
        return src.read_games(self.spark, self.path(GAMES_TABLE))

    def media_raw(self) -> DataFrame:
        return src.read_media(self.spark, self.path(MEDIA_TABLE))

    def trends_raw(self) -> DataFrame:
        return src.read_trends(self.spark, self.path(TRENDS_TABLE))

    def games(self) -> DataFrame:
        if self.clean:
            return self._stored("games", src.GAMES_RAW_SCHEMA, cleaning.load_games)
        return cleaning.load_games(self.games_raw())

    def media(self) -> DataFrame:
        if self.clean:
            return self._stored("articles", src.MEDIA_RAW_SCHEMA, cleaning.load_media)
        return cleaning.load_media(self.media_raw())

    def trends(self) -> DataFrame:
        if self.clean:
            return self._stored("trends", src.TRENDS_RAW_SCHEMA, cleaning.load_search_trends)
        return cleaning.load_search_trends(self.trends_raw())

    def save_clean(self, target: str) -> Feeds:
        """Write the clean feeds below `target` (games by year) and return readers that use them."""
        sinks.write_table(self.games(), f"{target}/games", ("year",))
        sinks.write_table(self.media(), f"{target}/articles")
        sinks.write_table(self.trends(), f"{target}/trends")
        return Feeds(self.spark, self.folder, target)

    def cleaned_games(self, target: str) -> DataFrame:
        """The clean games below `target`, which the first call writes."""
        stored = Feeds(self.spark, self.folder, target)
        try:
            return stored.games()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        sinks.write_table(self.games(), f"{target}/games", ("year",))
        return stored.games()

    def _stored(self, name: str, raw: StructType, clean: Callable[[DataFrame], DataFrame]) -> DataFrame:
        schema = clean(self.spark.createDataFrame([], raw)).schema  # an empty table has no file to take it from
        return self.spark.read.schema(schema).parquet(f"{self.clean}/{name}").select(*schema.names)
