"""Month-by-month comparison of attendance with an outside signal.

Both sides are aggregated to one row per month first (partial aggregation,
then a small shuffle), then full-outer-joined on the month, so a month present
on one side only keeps a NULL on the other (never a zero). The signal side is
clipped to the selection's year range, or, when the selection sets none, to
the first..last year of all clean games, taken from the month-level rows so
the games are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.operators import selection as sl

# The search term that follows the whole league (not one team).
LEAGUE_TERM = "pro hoops league"


def monthly_attendance(scoped_games: DataFrame) -> DataFrame:
    return scoped_games.groupBy("month").agg(F.avg("attendance").alias("avg_attendance"))


def _signal_filter(date_col: Column, bounds: tuple[Column, Column], sel: sl.Selection) -> Column:
    lo, hi = bounds
    pred = F.year(date_col).between(lo, hi)
    if not sel.include_offseason:
        pred = pred & ~sl.offseason(date_col, sel.offseason_months)
    return pred


def monthly_interest(trends: DataFrame, sel: sl.Selection, bounds: tuple[Column, Column],
                     term: str = LEAGUE_TERM) -> DataFrame:
    """Mean interest per month of one search term (any region), clipped to the year range."""
    rows = trends.where((F.col("term") == term) & _signal_filter(F.col("period"), bounds, sel))
    return rows.groupBy(F.col("period").alias("month")).agg(F.avg("interest").alias("avg_interest"))


def monthly_article_counts(media: DataFrame, sel: sl.Selection, bounds: tuple[Column, Column]) -> DataFrame:
    """Number of clean articles per publication month, clipped to the year range."""
    rows = media.where(_signal_filter(F.col("published_at"), bounds, sel))
    return rows.groupBy("month").agg(F.count(F.lit(1)).alias("total_mentions"))


def _overlay_with_game_years(games: DataFrame, sel: sl.Selection, signal: DataFrame, signal_col: str) -> DataFrame:
    """Overlay whose signal is clipped to the first..last year of all clean games.

    One pass over the games: every clean game is aggregated by month, with
    sums and counts taken over the scoped rows only. The year range then
    comes from the month-level rows (a few hundred, bounded by the calendar),
    so the games are not read a second time for it. The signal arrives
    aggregated per month over all years and is clipped after the join.
    """
    scoped_pred = sl.scoped_predicate(sel)
    in_scope = F.col("attendance") if scoped_pred is None else F.when(scoped_pred, F.col("attendance"))
    months = games.groupBy("month").agg(F.sum(in_scope).alias("_sum"), F.count(in_scope).alias("_n"),
                                        F.lit(True).alias("_games"))
    joined = months.join(signal, "month", "full")
    # Over month-level rows only: the range of years that have clean games.
    everything = Window.partitionBy()
    game_year = F.when(F.col("_games"), F.year("month"))
    lo, hi = F.min(game_year).over(everything), F.max(game_year).over(everything)
    ranged = joined.withColumn("_in_range", F.year("month").between(lo, hi))
    kept = ranged.where(F.col("_in_range") & ((F.col("_n") > 0) | F.col(signal_col).isNotNull()))
    return kept.select("month", F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("avg_attendance"),
                       signal_col)


def _any_year() -> tuple[Column, Column]:
    return F.lit(1), F.lit(9999)


def search_overlay(games: DataFrame, trends: DataFrame, sel: sl.Selection = sl.Selection(),
                   term: str = LEAGUE_TERM) -> DataFrame:
    """Monthly mean attendance beside monthly mean search interest for `term`."""
    if sel.years is None:
        sig = monthly_interest(trends, sel, _any_year(), term)
        return _overlay_with_game_years(games, sel, sig, "avg_interest")
    att = monthly_attendance(sl.scoped(games, sel))
    sig = monthly_interest(trends, sel, sl.year_bounds(games, sel), term)
    return att.join(sig, "month", "full").select("month", "avg_attendance", "avg_interest")


def media_overlay(games: DataFrame, media: DataFrame, sel: sl.Selection = sl.Selection()) -> DataFrame:
    """Monthly mean attendance beside the monthly number of articles."""
    if sel.years is None:
        sig = monthly_article_counts(media, sel, _any_year())
        return _overlay_with_game_years(games, sel, sig, "total_mentions")
    att = monthly_attendance(sl.scoped(games, sel))
    sig = monthly_article_counts(media, sel, sl.year_bounds(games, sel))
    return att.join(sig, "month", "full").select("month", "avg_attendance", "total_mentions")


def media_overlay_by_outlet(games: DataFrame, media: DataFrame, sel: sl.Selection = sl.Selection()) -> DataFrame:
    """The media overlay with each month's articles split by outlet (as written; NULL is an outlet of its own).

    A month with games but no articles has one row without an outlet.
    """
    clipped = _signal_filter(F.col("published_at"), _any_year() if sel.years is None else sl.year_bounds(games, sel), sel)
    outlets = media.where(clipped).groupBy("month", "media_name").agg(F.count(F.lit(1)).alias("mentions"))
    total = outlets.groupBy("month").agg(F.sum("mentions").alias("month_mentions"))
    months = _overlay_with_game_years(games, sel, total, "month_mentions") if sel.years is None else \
        monthly_attendance(sl.scoped(games, sel)).join(total, "month", "full")
    return months.join(outlets, "month", "left").select(
        "month", "media_name", "avg_attendance", "mentions", "month_mentions", (F.col("mentions") / F.col("month_mentions")).alias("share"))


def _pearson(x: Column, y: Column) -> Column:
    """Pearson correlation; NULL when fewer than two pairs or either side is constant."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    n = F.count(F.when(both, F.lit(1)))
    return F.when((n >= 2) & (F.var_pop(xs) > 0) & (F.var_pop(ys) > 0), F.corr(xs, ys))


def overlay_correlation(overlay: DataFrame, signal_col: str) -> DataFrame:
    """One row: number of months with both values and their Pearson correlation."""
    x, y = F.col("avg_attendance"), F.col(signal_col).cast("double")
    both = x.isNotNull() & y.isNotNull()
    return overlay.agg(F.count(F.when(both, F.lit(1))).alias("months"), _pearson(x, y).alias("correlation"))


def interest_lead_lag(overlay: DataFrame, max_lag: int = 3) -> DataFrame:
    """Correlation of attendance in month m with interest in month m + lag, lag in [-max_lag, max_lag].

    One pass over the overlay: every row sends, for each lag, its attendance
    under month + lag and its interest under its own month; grouping by
    (lag, month) brings each pair together (at most two rows per group), and
    a second group-by on the lag correlates the pairs.
    """
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag")
    sides = overlay.select("month", "avg_attendance", "avg_interest", lags).select(
        "lag",
        F.explode(F.array(
            F.struct(F.add_months("month", F.col("lag")).alias("target"),
                     F.col("avg_attendance").alias("x"), F.lit(None).cast("double").alias("y")),
            F.struct(F.col("month").alias("target"), F.lit(None).cast("double").alias("x"),
                     F.col("avg_interest").alias("y")),
        )).alias("s"))
    pairs = sides.groupBy("lag", "s.target").agg(F.max("s.x").alias("x"), F.max("s.y").alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = pairs.groupBy("lag").agg(F.count(F.lit(1)).alias("pairs"), _pearson(F.col("x"), F.col("y")).alias("correlation"))
    all_lags = overlay.sparkSession.range(-max_lag, max_lag + 1).select(F.col("id").cast("int").alias("lag"))
    # At most 2 * max_lag + 1 rows on each side.
    return (all_lags.join(F.broadcast(stats), "lag", "left")
            .select("lag", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "correlation"))
