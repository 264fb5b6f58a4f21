"""Search-interest analyses per series (term and region; a NULL region is the nationwide series)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import calendar as cal
from turnstile.operators.overlay import LEAGUE_TERM

SERIES = ("term", "geo")


def term_monthly_interest(trends: DataFrame) -> DataFrame:
    """Mean interest per series and month, averaging repeated exports of a month."""
    return trends.groupBy(*SERIES, "period").agg(F.count(F.lit(1)).alias("rows"),
                                                 F.avg("interest").alias("avg_interest"))


def term_peak_month(monthly: DataFrame) -> DataFrame:
    """Month of highest mean interest per series (ties to the earliest) and how many months tie."""
    # Over one series' months (bounded by the calendar), not over raw rows.
    w = Window.partitionBy(*SERIES)
    peak = monthly.withColumn("_max", F.max("avg_interest").over(w)).where(F.col("avg_interest") == F.col("_max"))
    return peak.groupBy(*SERIES).agg(F.min("period").alias("peak_period"),
                                     F.max("avg_interest").alias("peak_interest"),
                                     F.count(F.lit(1)).alias("peak_ties"))


def series_summary(trends: DataFrame) -> DataFrame:
    return trends.groupBy(*SERIES).agg(
        F.count_distinct("period").alias("months"),
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.avg("interest").alias("avg_interest"), F.max("interest").alias("max_interest"))


def search_month_profile(trends: DataFrame, term: str = LEAGUE_TERM) -> DataFrame:
    """Mean interest of `term` per month of the year, pooled over years and regions."""
    rows = trends.where(F.col("term") == term)
    return rows.groupBy(F.month("period").alias("month_index")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("interest").alias("avg_interest")
    ).select("month_index", cal.month_label_of_index(F.col("month_index")).alias("month_name"),
             "rows", "avg_interest")


def term_yearly_interest(trends: DataFrame) -> DataFrame:
    return trends.groupBy(*SERIES, F.year("period").alias("year")).agg(
        F.count_distinct("period").alias("months"), F.avg("interest").alias("avg_interest"))
