"""Jobs beyond the dashboard: breakdowns, team analyses, coverage and search series.

Each is a function of (spark, data folder) returning a lazy DataFrame (a few
cut lineage with checkpoints first, in the shared checkpoint folder).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import breakdowns as bd
from turnstile.operators import deliveries as dv
from turnstile.operators import media as md
from turnstile.operators import models as mo
from turnstile.operators import names as nm
from turnstile.operators import overlay as ov
from turnstile.operators import search as se
from turnstile.operators import selection as sl
from turnstile.operators import teams as tm
from turnstile.plans.dashboard import build_dashboard, dashboard_summary
from turnstile.plans.feed_jobs import VENUE_AND_TYPE, current_eligible_games
from turnstile.plans.feeds import Feeds
from turnstile.session import work_folder


def _eligible(spark: SparkSession, folder: str) -> DataFrame:
    return sl.eligible(Feeds(spark, folder).games())


# --- breakdowns over eligible games --------------------------------------------------

def weekday_by_game_type(spark: SparkSession, folder: str) -> DataFrame:
    """Game count and mean attendance per game type and weekday."""
    return bd.weekday_by_game_type(_eligible(spark, folder))


def season_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """First and last game date, game days and games per year and game type."""
    return bd.season_calendar(_eligible(spark, folder))


def attendance_by_year_and_type(spark: SparkSession, folder: str) -> DataFrame:
    """Game count and mean attendance per year and game type."""
    return bd.attendance_by_year_and_type(_eligible(spark, folder))


def attendance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance totals and means per year and game type, with year subtotals and a grand total."""
    return bd.attendance_rollup(_eligible(spark, folder))


def team_home_away_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Games and mean attendance of every team at home and away."""
    return bd.team_home_away_summary(_eligible(spark, folder))


def arena_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Arenas ranked by mean attendance, with game counts and the highest crowd."""
    return bd.arena_ranking(_eligible(spark, folder))


def state_city_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Game count and mean attendance per state and city."""
    return bd.state_city_breakdown(_eligible(spark, folder))


def team_year_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Home teams ranked within each year by mean attendance."""
    return bd.team_year_ranking(_eligible(spark, folder))


def yearly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Mean attendance per year and its change from the previous year."""
    return bd.yearly_change(_eligible(spark, folder))


def monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean attendance beside the previous month's and the same month a year earlier."""
    return bd.monthly_change(_eligible(spark, folder))


def deseasonalized_monthly_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean attendance beside the mean of its calendar month over all years."""
    return bd.deseasonalized_monthly_attendance(_eligible(spark, folder))


def team_month_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Team by month-of-year table of mean home attendance."""
    return bd.team_month_matrix(_eligible(spark, folder))


def team_attendance_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each home team's share of its year's total attendance."""
    return bd.team_attendance_share(_eligible(spark, folder))


def attendance_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of attendance per year."""
    return bd.attendance_percentiles(_eligible(spark, folder))


def approx_attendance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of attendance per year from a quantile sketch (rank error well under 1%)."""
    return bd.approx_attendance_quantiles(_eligible(spark, folder))


# --- teams over current games ----------------------------------------------------------

def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Meetings, home games and mean attendance per pair of teams (current games)."""
    return tm.head_to_head(current_eligible_games(spark, folder, VENUE_AND_TYPE))


def attendance_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Games more than three standard deviations from their home team's mean attendance."""
    return tm.attendance_outliers(current_eligible_games(spark, folder, VENUE_AND_TYPE))


def team_rolling_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Each home game's mean attendance over it and the team's four previous home games."""
    return tm.team_rolling_attendance(current_eligible_games(spark, folder, VENUE_AND_TYPE))


def team_attendance_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares attendance trend per home team (spectators per year)."""
    return tm.team_attendance_trend(current_eligible_games(spark, folder, VENUE_AND_TYPE))


def team_matchup_components(spark: SparkSession, folder: str) -> DataFrame:
    """Leagues found as connected groups of teams that played each other."""
    return tm.team_matchup_components(_eligible(spark, folder))


def team_search_vs_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and month: mean home attendance beside search interest for the team's name."""
    f = Feeds(spark, folder)
    return tm.team_search_vs_attendance(sl.eligible(f.games()), f.trends())


# --- news coverage -----------------------------------------------------------------------

def outlet_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Outlets ranked by article count, with first and last publication time."""
    return md.outlet_ranking(Feeds(spark, folder).media())


def outlet_monthly_top(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the outlet with most articles and its share."""
    return md.outlet_monthly_top(Feeds(spark, folder).media())


def daily_article_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Articles, distinct ids and distinct outlets per publication day."""
    return md.daily_article_counts(Feeds(spark, folder).media())


def monthly_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Articles and distinct outlets per publication month over the whole feed."""
    return md.monthly_mentions(Feeds(spark, folder).media())


def approx_distinct_articles_per_outlet(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct article ids per outlet estimated with HyperLogLog++ (within a few percent), beside exact row counts."""
    return md.approx_distinct_articles_per_outlet(Feeds(spark, folder).media())


def approx_distinct_titles_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct headlines per month (trimmed, lower-cased) estimated with HyperLogLog++."""
    return md.approx_distinct_titles_per_month(Feeds(spark, folder).media())


def approx_top_outlets(spark: SparkSession, folder: str) -> DataFrame:
    """The ten outlets with most articles, with their counts."""
    return md.approx_top_outlets(Feeds(spark, folder).media())


def _team_matches(f: Feeds) -> DataFrame:
    teams = sl.eligible(f.games()).select(F.col("home_team").alias("team"))
    return md.headline_team_matches(f.media(), teams)


def team_media_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly number of headlines naming each team."""
    return _team_matches(Feeds(spark, folder))


def team_coverage_vs_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and year: home games and mean attendance beside headlines naming the team."""
    f = Feeds(spark, folder)
    return md.team_coverage_vs_attendance(sl.eligible(f.games()), _team_matches(f))


# --- search series ---------------------------------------------------------------------------

def term_monthly_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Mean search interest per series and month, repeated exports averaged."""
    return se.term_monthly_interest(Feeds(spark, folder).trends())


def term_peak_month(spark: SparkSession, folder: str) -> DataFrame:
    """The month of highest interest of each search series."""
    return se.term_peak_month(se.term_monthly_interest(Feeds(spark, folder).trends()))


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Months covered, first and last month, mean and peak interest per search series."""
    return se.series_summary(Feeds(spark, folder).trends())


def search_month_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean league-term search interest per month of the year, pooled over years and regions."""
    return se.search_month_profile(Feeds(spark, folder).trends())


def term_yearly_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Mean search interest per series and year."""
    return se.term_yearly_interest(Feeds(spark, folder).trends())


# --- models and estimates ----------------------------------------------------------------------

def attendance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict held-out games (game_id % 5 == 0) from a model fit on all other current games."""
    train, test = mo.held_out_split(current_eligible_games(spark, folder))
    return mo.predict_attendance(train, test)


def interest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-month forecast of league-term search interest, one series per region."""
    return mo.interest_forecast(Feeds(spark, folder).trends())


def team_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Home teams grouped by the shape of their month-of-year attendance."""
    return mo.team_clusters(_eligible(spark, folder))


def sampled_key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Headline numbers of the standard selection estimated from a 10% sample."""
    return mo.sampled_key_metrics(sl.selected(Feeds(spark, folder).games(), sl.STANDARD_SELECTION))


def attendance_dashboard(spark: SparkSession, folder: str, selection: sl.Selection = sl.STANDARD_SELECTION,
                         grain: str = "yearly") -> DataFrame:
    """Every dashboard result for one selection, flattened to (result, item, measure, value, text).

    The feeds are cleaned once and all results read the clean tables. The detail
    tables are written in full; their rows here say where.
    """
    out = work_folder(spark, "attendance_dashboard")
    f = Feeds(spark, folder).save_clean(f"{out}/clean")
    return dashboard_summary(spark, build_dashboard(spark, f.games(), f.media(), f.trends(), selection, grain), out)


def outlet_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each outlet's share of the year's articles, to see coverage concentrating or spreading."""
    return md.outlet_share_trend(Feeds(spark, folder).media())


def arena_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Per arena and year, mean attendance relative to the arena's record crowd."""
    return bd.arena_utilisation(_eligible(spark, folder))


def team_search_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per team, monthly home attendance against searches for the team's name shifted -3..3 months."""
    f = Feeds(spark, folder)
    return tm.team_search_lead_lag(tm.team_search_vs_attendance(sl.eligible(f.games()), f.trends()))


def team_coverage_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's share of all headline mentions per month beside its attendance rank."""
    f = Feeds(spark, folder)
    return md.team_coverage_share(sl.eligible(f.games()), _team_matches(f))


def media_overlay_by_outlet(spark: SparkSession, folder: str) -> DataFrame:
    """The media overlay split by outlet, to tell one loud outlet from broad coverage."""
    f = Feeds(spark, folder)
    return ov.media_overlay_by_outlet(f.games(), f.media())


def pregame_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each game's attendance beside the headlines that named the home team in the week before."""
    return md.pregame_coverage(current_eligible_games(spark, folder, VENUE_AND_TYPE),
                               dv.current_articles(Feeds(spark, folder).media_raw(), without=("media_name", "url")))


def syndicated_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Stories that several outlets ran under one headline, with their spread and who ran them first."""
    return md.syndicated_stories(dv.current_articles(Feeds(spark, folder).media_raw(), without=("url",)))


def attendance_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How far search interest and coverage each go along with attendance once season, growth and the other are accounted for."""
    f = Feeds(spark, folder)
    return mo.attendance_drivers(ov.search_overlay(f.games(), f.trends()), ov.media_overlay(f.games(), f.media()))


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Names that the feeds spell in several ways, with the usual spelling of each."""
    f = Feeds(spark, folder)
    return nm.name_variants(f.games(), f.media())


# The view whose selector counts are shown when the user names none: four states of the standard selection.
FOUR_STATES = replace(sl.STANDARD_SELECTION, states=("AV", "BK", "CQ", "DX"))


def selection_options(spark: SparkSession, folder: str, selection: sl.Selection = FOUR_STATES, clean: str | None = None) -> DataFrame:
    """For one selection, the games behind every selector value, so that users see which choices lead to data.

    `clean` names a folder for the clean games: the first call cleans the feed and
    writes them there, and further selections are answered from that table.
    """
    clean = clean or f"{work_folder(spark, 'selection_options')}/clean"
    return sl.selection_options(Feeds(spark, folder).cleaned_games(clean), selection)
