"""Headline numbers, attendance trends and the team / weekday / month breakdowns.

Every mean is over game rows (repeated deliveries counted), never a mean of
means. Group-bys are partially aggregated before the shuffle, so a hot key
costs one partial row per task, not a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import calendar as cal
from turnstile.functions.formatting import thousands_label
from turnstile.operators.ranking import global_rank

GRAINS = {"daily": "game_date", "monthly": "month", "yearly": "year"}


def key_metrics(selected: DataFrame) -> DataFrame:
    """One row: game count, mean, highest and lowest attendance, and the mean as a label.

    An empty selection gives total_games 0 and NULLs (a global aggregate
    always returns one row).
    """
    agg = selected.agg(
        F.count(F.lit(1)).alias("total_games"),
        F.avg("attendance").alias("avg_attendance"),
        F.max("attendance").alias("max_attendance"),
        F.min("attendance").alias("min_attendance"),
    )
    return agg.withColumn("avg_label", thousands_label(F.col("avg_attendance")))


def attendance_trend(selected: DataFrame, grain: str = "yearly") -> DataFrame:
    """Mean attendance per game day, calendar month or year (the default grain)."""
    key = GRAINS[grain]
    return selected.groupBy(key).agg(F.avg("attendance").alias("avg_attendance"))


def game_detail(selected: DataFrame) -> DataFrame:
    """The selected games, flagging every game that reached the selection's highest attendance.

    The maximum is a scalar subquery (one value, computed once), not an
    unpartitioned window that would pull every game into one task.
    """
    top = selected.agg(F.max("attendance")).scalar()
    return selected.withColumn("is_max", F.coalesce(F.col("attendance") == top, F.lit(False)))


def home_team_ranking(selected: DataFrame) -> DataFrame:
    """Home teams by mean attendance, ranked 1..n; ties ordered by name (binary order)."""
    means = (selected.where(F.col("home_team").isNotNull())
             .groupBy("home_team").agg(F.avg("attendance").alias("avg_attendance")))
    return global_rank(means, [F.desc("avg_attendance"), F.asc("home_team")], "team_rank")


def weekday_profile(spark: SparkSession, selected: DataFrame) -> DataFrame:
    """Mean attendance per weekday, always seven rows (Monday = 0); NULL for days without games."""
    means = (selected.groupBy(cal.day_index(F.col("game_date")).alias("day_index"))
             .agg(F.avg("attendance").alias("avg_attendance")))
    spine = spark.range(7).select(F.col("id").cast("int").alias("day_index"))
    spine = spine.withColumn("day_of_week", cal.weekday_name_of_index(F.col("day_index")))
    # At most seven aggregated rows: a bounded broadcast.
    return spine.join(F.broadcast(means), "day_index", "left").select("day_index", "day_of_week", "avg_attendance")


def month_profile(scoped: DataFrame) -> DataFrame:
    """Mean attendance per month of the year pooled over years; only months with games."""
    idx = F.month("game_date").alias("month_index")
    return (scoped.groupBy(idx).agg(F.avg("attendance").alias("avg_attendance"))
            .select("month_index", cal.month_label_of_index(F.col("month_index")).alias("month_name"),
                    "avg_attendance"))
