"""Attendance breakdowns by year, game type, weekday, venue and team over eligible games.

All are group-bys with partial (map-side) aggregation. Windows, where used,
run over already-aggregated rows (one per team, year or month), never over
game rows. Null keys form their own group unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import calendar as cal
from turnstile.operators.ranking import global_rank, running_total_within_groups, sequence_within_groups



def _rows():
    return F.count(F.lit(1))


def _avg():
    return F.avg("attendance")


def weekday_by_game_type(games: DataFrame) -> DataFrame:
    return (games.groupBy("game_type", cal.day_index(F.col("game_date")).alias("day_index"))
            .agg(_rows().alias("games"), _avg().alias("avg_attendance")))


def season_calendar(games: DataFrame) -> DataFrame:
    """First and last game date, distinct game days and distinct games per (year, game type)."""
    return games.groupBy("year", "game_type").agg(
        F.min("game_date").alias("first_date"), F.max("game_date").alias("last_date"),
        F.count_distinct("game_date").alias("game_days"), F.count_distinct("game_id").alias("games"))


def attendance_by_year_and_type(games: DataFrame) -> DataFrame:
    return games.groupBy("year", "game_type").agg(_rows().alias("games"), _avg().alias("avg_attendance"))


def attendance_rollup(games: DataFrame) -> DataFrame:
    """Totals per (year, game type), subtotals per year (level 1) and a grand total (level 2)."""
    agg = games.rollup("year", "game_type").agg(
        F.grouping_id().alias("_gid"), _rows().alias("games"), F.sum("attendance").alias("total_attendance"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return agg.select(level.alias("level"), "year", "game_type", "games", "total_attendance",
                      (F.col("total_attendance") / F.col("games")).alias("avg_attendance"))


def team_home_away_summary(games: DataFrame) -> DataFrame:
    """Games and mean attendance of every team at home and away (0 and NULL when it never played that side)."""
    sides = games.select(
        F.explode(F.array(
            F.struct(F.col("home_team").alias("team"), F.lit(True).alias("home")),
            F.struct(F.col("away_team").alias("team"), F.lit(False).alias("home")),
        )).alias("s"), "attendance",
    ).select("s.team", "s.home", "attendance").where(F.col("team").isNotNull())
    home, away = F.col("home"), ~F.col("home")
    return sides.groupBy("team").agg(
        F.count(F.when(home, 1)).alias("home_games"), F.avg(F.when(home, F.col("attendance"))).alias("home_avg"),
        F.count(F.when(away, 1)).alias("away_games"), F.avg(F.when(away, F.col("attendance"))).alias("away_avg"))


def arena_ranking(games: DataFrame) -> DataFrame:
    stats = games.where(F.col("arena").isNotNull()).groupBy("arena").agg(
        _rows().alias("games"), _avg().alias("avg_attendance"), F.max("attendance").alias("max_attendance"))
    return global_rank(stats, [F.desc("avg_attendance"), F.asc("arena")], "arena_rank")


def state_city_breakdown(games: DataFrame) -> DataFrame:
    return games.groupBy("state", "city").agg(_rows().alias("games"), _avg().alias("avg_attendance"))


def team_year_ranking(games: DataFrame) -> DataFrame:
    """Home teams ranked within each year by mean attendance; ties by name."""
    stats = games.where(F.col("home_team").isNotNull()).groupBy("year", "home_team").agg(
        _rows().alias("games"), _avg().alias("avg_attendance"))
    ranked = sequence_within_groups(stats, ["year"], [F.desc("avg_attendance"), F.asc("home_team")], "year_rank")
    return ranked.withColumn("year_rank", F.col("year_rank").cast("int"))


def _means(games: DataFrame, key: str) -> DataFrame:
    return games.groupBy(key).agg(_avg().alias("avg_attendance"))


def yearly_change(games: DataFrame) -> DataFrame:
    """Mean per year beside the previous calendar year's mean and the change in percent."""
    cur = _means(games, "year")
    prev = cur.select((F.col("year") + 1).alias("year"), F.col("avg_attendance").alias("prev_avg"))
    out = cur.join(prev, "year", "left")
    change = F.when(F.col("prev_avg") != 0,
                    100 * (F.col("avg_attendance") - F.col("prev_avg")) / F.col("prev_avg"))
    return out.select("year", "avg_attendance", "prev_avg", change.alias("change_pct"))


def monthly_change(games: DataFrame) -> DataFrame:
    """Mean per month beside the mean of the calendar month before and of the same month a year before."""
    cur = _means(games, "month")
    prev_m = cur.select(F.add_months("month", 1).alias("month"), F.col("avg_attendance").alias("prev_month_avg"))
    prev_y = cur.select(F.add_months("month", 12).alias("month"), F.col("avg_attendance").alias("prev_year_avg"))
    return cur.join(prev_m, "month", "left").join(prev_y, "month", "left") \
        .select("month", "avg_attendance", "prev_month_avg", "prev_year_avg")


def deseasonalized_monthly_attendance(games: DataFrame) -> DataFrame:
    """Monthly mean beside the pooled mean of its calendar month, their difference and ratio."""
    monthly = _means(games, "month").withColumn("_m", F.month("month"))
    seasonal = games.groupBy(F.month("game_date").alias("_m")).agg(_avg().alias("seasonal_avg"))
    out = monthly.join(seasonal, "_m")
    return out.select(
        "month", "avg_attendance", "seasonal_avg",
        (F.col("avg_attendance") - F.col("seasonal_avg")).alias("deviation"),
        F.when(F.col("seasonal_avg") != 0, F.col("avg_attendance") / F.col("seasonal_avg")).alias("ratio"))


def team_month_matrix(games: DataFrame) -> DataFrame:
    """One row per home team, one column per calendar month (jan..dec) of mean home attendance."""
    names = [m.lower() for m in cal.MONTH_LABELS]
    staged = games.where(F.col("home_team").isNotNull()).withColumn("_m", F.month("game_date"))
    wide = staged.groupBy("home_team").pivot("_m", list(range(1, 13))).agg(_avg())
    return wide.select("home_team", *[F.col(str(i + 1)).alias(n) for i, n in enumerate(names)])


def team_attendance_share(games: DataFrame) -> DataFrame:
    """Each home team's share of its year's total attendance (NULL home teams count in the total)."""
    per_team = games.groupBy("year", "home_team").agg(F.sum("attendance").alias("team_attendance"))
    per_year = per_team.groupBy("year").agg(F.sum("team_attendance").alias("year_attendance"))
    out = per_team.where(F.col("home_team").isNotNull()).join(per_year, "year")
    return out.select("year", "home_team", "team_attendance", "year_attendance",
                      F.when(F.col("year_attendance") != 0,
                             F.col("team_attendance") / F.col("year_attendance")).alias("share"))


def attendance_percentiles(games: DataFrame, fractions: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Exact nearest-rank percentiles per year: the smallest value with at least q * games rows at or below it.

    Rows are first counted per (year, attendance value); the running count
    over those distinct values is range-partitioned, so a year holding most
    of the rows (or most of the distinct values) is split across tasks.
    """
    counts = games.groupBy("year", "attendance").agg(_rows().alias("_n"))
    counts = running_total_within_groups(counts, ["year"], [F.col("attendance")], "_n", "_cum")
    totals = counts.groupBy("year").agg(F.sum("_n").alias("_games"))
    counts = counts.join(totals, "year")
    aggs = [F.min(F.when(F.col("_cum") >= q * F.col("_games"), F.col("attendance"))).alias(f"p{round(q * 100)}")
            for q in fractions]
    return counts.groupBy("year").agg(F.max("_games").alias("games"), *aggs)


def approx_attendance_quantiles(games: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile per year from a mergeable quantile sketch (rank error about 1/accuracy)."""
    q = F.percentile_approx("attendance", [0.5, 0.9], accuracy)
    return games.groupBy("year").agg(_rows().alias("games"), q.alias("_q")) \
        .select("year", "games", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def arena_utilisation(games: DataFrame) -> DataFrame:
    """Per arena and year: games, mean attendance, the arena's record crowd over all years, and their ratio.

    Shows how full each arena runs relative to its best-attended game.
    """
    per_year = games.where(F.col("arena").isNotNull()).groupBy("arena", "year").agg(
        _rows().alias("games"), _avg().alias("avg_attendance"), F.max("attendance").alias("_max"))
    # Over one arena's years (bounded by the calendar), not over games.
    record = F.max("_max").over(Window.partitionBy("arena"))
    out = per_year.withColumn("record_attendance", record)
    return out.select("arena", "year", "games", "avg_attendance", "record_attendance",
                      F.when(F.col("record_attendance") > 0,
                             F.col("avg_attendance") / F.col("record_attendance")).alias("utilisation"))
