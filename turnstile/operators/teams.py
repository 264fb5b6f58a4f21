"""Per-team analyses: meetings, outliers, rolling form, attendance trend and leagues.

Most take the current games table (one row per game from its latest
delivery) so a redelivered game counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.operators.components import connected_components
from turnstile.operators.ranking import sequence_within_groups

GAMES_PER_BLOCK = 1000


def head_to_head(games: DataFrame) -> DataFrame:
    """Meetings per unordered pair of teams: games, games with the first-named team at home, mean attendance."""
    both = games.where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    a = F.least("home_team", "away_team")
    b = F.greatest("home_team", "away_team")
    return both.groupBy(a.alias("team_a"), b.alias("team_b")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("home_team") == a, 1)).alias("a_home_games"),
        F.avg("attendance").alias("avg_attendance"),
    )


def attendance_outliers(games: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Games more than `threshold` population standard deviations from their home team's mean.

    Team statistics are one row per team; the join back to games lets adaptive
    execution broadcast them once their measured size is small, and split a
    hot team's partition otherwise.
    """
    homes = games.where(F.col("home_team").isNotNull())
    stats = homes.groupBy("home_team").agg(F.avg("attendance").alias("team_mean"),
                                           F.stddev_pop("attendance").alias("team_std"))
    joined = homes.join(stats, "home_team")
    out = joined.where((F.col("team_std") > 0)
                       & (F.abs(F.col("attendance") - F.col("team_mean")) > threshold * F.col("team_std")))
    return out.select("game_id", "home_team", "game_date", "attendance", "team_mean", "team_std",
                      ((F.col("attendance") - F.col("team_mean")) / F.col("team_std")).alias("z"))


def team_rolling_attendance(games: DataFrame, window: int = 5) -> DataFrame:
    """Mean attendance over each home game and the team's `window - 1` previous home games.

    Games are numbered within their team (date, then id) without a per-team
    window, and every team's games are cut into blocks by number. A block also
    gets the `window - 1` games before it, so that its means need no other block
    and a team with most of the games is spread over many tasks.
    """
    homes = games.where(F.col("home_team").isNotNull()).select("game_id", "home_team", "game_date", "attendance")
    numbered = sequence_within_groups(homes, ["home_team"], [F.col("game_date"), F.col("game_id")], "seq")
    size = max(GAMES_PER_BLOCK, window)
    own, last = F.floor(F.col("seq") / size), F.floor((F.col("seq") + window - 1) / size)
    blocks = numbered.withColumn("_block", F.explode(F.array_distinct(F.array(own, last))))
    recent = Window.partitionBy("home_team", "_block").orderBy("seq").rowsBetween(1 - window, 0)
    rolled = blocks.withColumn("rolling_avg", F.avg("attendance").over(recent)) \
        .withColumn("window_games", F.count(F.lit(1)).over(recent).cast("int"))
    return rolled.where(F.col("_block") == own).select(
        "game_id", "home_team", "game_date", "attendance", "rolling_avg", "window_games")


def team_attendance_trend(games: DataFrame, base_year: int = 2000) -> DataFrame:
    """Least-squares line of attendance against (year - base_year) per home team.

    slope in spectators per year, intercept the fitted value at base_year;
    both NULL when the team's games span fewer than two distinct years.
    """
    homes = games.where(F.col("home_team").isNotNull()).withColumn("_x", (F.col("year") - base_year).cast("double"))
    stats = homes.groupBy("home_team").agg(
        F.count(F.lit(1)).alias("games"),
        F.covar_pop("_x", "attendance").alias("_cov"), F.var_pop("_x").alias("_var"),
        F.avg("_x").alias("_mx"), F.avg("attendance").alias("_my"),
        F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    fit = F.col("_lo") < F.col("_hi")
    slope = F.when(fit, F.col("_cov") / F.col("_var"))
    return stats.select("home_team", "games", slope.alias("slope"),
                        F.when(fit, F.col("_my") - slope * F.col("_mx")).alias("intercept"))


def team_matchup_components(games: DataFrame) -> DataFrame:
    """Connected groups of teams linked by having played each other, however long the chain between them."""
    pairs = games.select("home_team", "away_team").distinct()
    linked = connected_components(pairs, "home_team", "away_team")
    teams = pairs.select(F.explode(F.array("home_team", "away_team")).alias("team")).where("team IS NOT NULL").distinct()
    labels = teams.join(linked.withColumnRenamed("node", "team"), "team", "left") \
        .select("team", F.coalesce("component", "team").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("team", "component", "component_size")


def team_search_vs_attendance(games: DataFrame, trends: DataFrame) -> DataFrame:
    """Per team and month: mean home attendance beside mean search interest for the team's own name.

    A search term matches a team when both are equal after lower-casing;
    phrases around a name ('... tickets') do not match.
    """
    homes = games.where(F.col("home_team").isNotNull())
    teams = homes.select(F.col("home_team").alias("team")).distinct() \
        .withColumn("_key", F.lower("team"))
    att = homes.groupBy(F.col("home_team").alias("team"), "month").agg(F.avg("attendance").alias("avg_attendance"))
    # A team has one key, so the means can be taken before the join, and a hot term meets it as one row a month.
    searches = trends.groupBy(F.lower("term").alias("_key"), F.col("period").alias("month")) \
        .agg(F.avg("interest").alias("avg_interest")).join(teams, "_key")
    return att.join(searches, ["team", "month"], "full").select("team", "month", "avg_attendance", "avg_interest")


def team_search_lead_lag(team_months: DataFrame, max_lag: int = 3) -> DataFrame:
    """Per team, correlation of monthly home attendance in month m with name searches in month m + lag.

    `team_months` is the output of team_search_vs_attendance. One pass: each
    row sends, for every lag, its attendance under month + lag and its
    interest under its own month; grouping by (team, lag, month) pairs them
    (at most two rows per group). Every team gets all 2 * max_lag + 1 lags.
    """
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag")
    sides = team_months.select("team", "month", "avg_attendance", "avg_interest", lags).select(
        "team", "lag",
        F.explode(F.array(
            F.struct(F.add_months("month", F.col("lag")).alias("target"),
                     F.col("avg_attendance").alias("x"), F.lit(None).cast("double").alias("y")),
            F.struct(F.col("month").alias("target"), F.lit(None).cast("double").alias("x"),
                     F.col("avg_interest").alias("y")),
        )).alias("s"))
    pairs = sides.groupBy("team", "lag", "s.target").agg(F.max("s.x").alias("x"), F.max("s.y").alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    n = F.count(F.lit(1))
    stats = pairs.groupBy("team", "lag").agg(
        n.alias("pairs"),
        F.when((n >= 2) & (F.var_pop("x") > 0) & (F.var_pop("y") > 0), F.corr("x", "y")).alias("correlation"))
    every = team_months.select("team").distinct().select("team", lags)
    return every.join(stats, ["team", "lag"], "left").select(
        "team", F.col("lag").cast("int").alias("lag"),
        F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "correlation")
