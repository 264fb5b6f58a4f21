"""Jobs behind the dashboard's own results, each a function of (spark, data folder).

The data folder holds the raw feeds as tables named game_attendance,
media_articles and search_interest. Each job returns a lazy DataFrame; the
caller decides whether to show, write or count it. Aggregated results come in
the order the dashboard shows them (time, rank, weekday, month); a sort of a
few hundred aggregated rows is cheap. The detail tables are as large as the
feeds and stay unsorted; sort them on request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import metrics as m
from turnstile.operators import overlay as ov
from turnstile.operators import selection as sl
from turnstile.plans.feeds import Feeds

STANDARD = sl.STANDARD_SELECTION


# --- overlays -----------------------------------------------------------------

def search_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean attendance beside league search interest, default settings (the flagship)."""
    f = Feeds(spark, folder)
    return ov.search_overlay(f.games(), f.trends(), sl.Selection()).orderBy("month")


def search_overlay_in_season(spark: SparkSession, folder: str) -> DataFrame:
    """The search overlay with November-April removed from both sides."""
    f = Feeds(spark, folder)
    return ov.search_overlay(f.games(), f.trends(), sl.Selection().in_season()).orderBy("month")


def search_overlay_selected(spark: SparkSession, folder: str) -> DataFrame:
    """The search overlay with the attendance side limited to the standard selection."""
    f = Feeds(spark, folder)
    return ov.search_overlay(f.games(), f.trends(), STANDARD.scoped_to_selection()).orderBy("month")


def media_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean attendance beside the monthly article count, default settings."""
    f = Feeds(spark, folder)
    return ov.media_overlay(f.games(), f.media(), sl.Selection()).orderBy("month")


def media_overlay_in_season(spark: SparkSession, folder: str) -> DataFrame:
    """The media overlay with November-April removed from both sides."""
    f = Feeds(spark, folder)
    return ov.media_overlay(f.games(), f.media(), sl.Selection().in_season()).orderBy("month")


def media_overlay_selected(spark: SparkSession, folder: str) -> DataFrame:
    """The media overlay with the attendance side limited to the standard selection."""
    f = Feeds(spark, folder)
    return ov.media_overlay(f.games(), f.media(), STANDARD.scoped_to_selection()).orderBy("month")


def _default_search_overlay(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return ov.search_overlay(f.games(), f.trends(), sl.Selection())


def overlay_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of monthly attendance and league search interest."""
    return ov.overlay_correlation(_default_search_overlay(spark, folder), "avg_interest")


def media_overlay_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of monthly attendance and monthly article count."""
    f = Feeds(spark, folder)
    return ov.overlay_correlation(ov.media_overlay(f.games(), f.media(), sl.Selection()), "total_mentions")


def interest_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance against search interest shifted -3..3 months."""
    return ov.interest_lead_lag(_default_search_overlay(spark, folder)).orderBy("lag")


# --- selection relations and option domains -------------------------------------

def eligible_games(spark: SparkSession, folder: str) -> DataFrame:
    """Clean games without the all-star exhibition sides: the base of every selection."""
    return sl.eligible(Feeds(spark, folder).games())


def eligible_games_in_season(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible games without November-April."""
    return sl.eligible(Feeds(spark, folder).games(), sl.Selection().in_season())


def year_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Years of the clean games with the first and last year (the year slider's bounds)."""
    return sl.year_domain(Feeds(spark, folder).games()).orderBy("year")


def game_type_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Game types offered for selection, each with the date it first appears."""
    return sl.game_type_domain(Feeds(spark, folder).games()).orderBy("first_date", "game_type")


def dimension_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Selectable values of home team, away team, city, state and arena (the selection lists)."""
    return sl.dimension_domains(Feeds(spark, folder).games()).orderBy("dimension", "value")


# --- headline numbers, trends, breakdowns ----------------------------------------

def _standard(spark: SparkSession, folder: str, sel: sl.Selection = STANDARD) -> DataFrame:
    return sl.selected(Feeds(spark, folder).games(), sel)


def game_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The standard selection's games, flagging those at its highest attendance."""
    return m.game_detail(_standard(spark, folder))


def key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Headline numbers of the standard selection: games, mean, highest, lowest, and the mean as a label."""
    return m.key_metrics(_standard(spark, folder))


def key_metrics_in_season(spark: SparkSession, folder: str) -> DataFrame:
    """Headline numbers of the standard selection without November-April."""
    return m.key_metrics(_standard(spark, folder, STANDARD.in_season()))


def trend_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Mean attendance per game day of the standard selection."""
    return m.attendance_trend(_standard(spark, folder), "daily").orderBy("game_date")


def trend_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Mean attendance per month of the standard selection."""
    return m.attendance_trend(_standard(spark, folder), "monthly").orderBy("month")


def trend_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Mean attendance per year of the standard selection (the default trend)."""
    return m.attendance_trend(_standard(spark, folder), "yearly").orderBy("year")


def home_team_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Home teams of the standard selection ranked by mean attendance."""
    return m.home_team_ranking(_standard(spark, folder)).orderBy("team_rank")


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean attendance per weekday of the standard selection, always seven rows."""
    return m.weekday_profile(spark, _standard(spark, folder)).orderBy("day_index")


def month_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean attendance per month of the year over every eligible game (the default mode ignores the selection)."""
    return m.month_profile(sl.scoped(Feeds(spark, folder).games(), STANDARD)).orderBy("month_index")


def month_profile_in_season(spark: SparkSession, folder: str) -> DataFrame:
    """Month-of-year mean attendance of the standard selection without November-April."""
    return m.month_profile(sl.scoped(Feeds(spark, folder).games(), STANDARD.in_season())).orderBy("month_index")


def media_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean article; the game selection does not apply."""
    return Feeds(spark, folder).media().select("id", "published_at", "title", "media_name", "url")


def trends_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean search row; the game selection does not apply."""
    return Feeds(spark, folder).trends()
