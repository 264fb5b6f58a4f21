"""Names that the feeds spell in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.parsing import strip

# Which game columns hold names of which kind.
GAME_NAMES = {"game_type": "game_type", "home_team": "team", "away_team": "team", "city": "city", "state": "state", "arena": "arena"}


def name_key(name):
    """What the spellings of one name share: lower case, single spaces, no white space around. Accents count."""
    return strip(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def name_variants(games: DataFrame, media: DataFrame) -> DataFrame:
    """Every spelling of a name that has at least two, how often it occurs, and the name's usual spelling.

    The usual spelling is the most frequent one, ties going to the smallest. Cells are counted
    per spelling first, so names are compared once per spelling, whatever the number of rows.
    """
    kind = F.element_at(F.create_map(*[F.lit(x) for pair in GAME_NAMES.items() for x in pair]), F.col("_column"))
    cells = games.select(*GAME_NAMES).unpivot([], list(GAME_NAMES), "_column", "spelling").select(kind.alias("dimension"), "spelling") \
        .unionByName(media.select(F.lit("outlet").alias("dimension"), F.col("media_name").alias("spelling")))
    counted = cells.where(F.col("spelling").isNotNull()).groupBy("dimension", "spelling").agg(F.count(F.lit(1)).alias("occurrences"))
    name = Window.partitionBy("dimension", name_key(F.col("spelling")))
    usual = F.min(F.struct((-F.col("occurrences")).alias("most"), "spelling")).over(name)["spelling"]
    return counted.select("*", usual.alias("usual_spelling"), F.count(F.lit(1)).over(name).alias("_spellings")) \
        .where("_spellings >= 2").drop("_spellings")
