"""Properties that hold on any data: every raw row is kept or rejected once, means compose, shapes hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from turnstile.operators import breakdowns as bd, cleaning, metrics as m, overlay as ov, selection as sl
from turnstile.plans.feeds import Feeds

FOLDERS = ("odd", "sf0.001")


@pytest.mark.parametrize("name", FOLDERS)
def test_kept_plus_rejected_is_everything(spark, name):
    f = Feeds(spark, data_folder(name))
    for raw, clean, rejected in (
        (f.games_raw(), cleaning.load_games, cleaning.quarantine_games),
        (f.media_raw(), cleaning.load_media, cleaning.quarantine_media),
        (f.trends_raw(), cleaning.load_search_trends, cleaning.quarantine_trends),
    ):
        assert clean(raw).count() + rejected(raw).count() == raw.count()
    report = cleaning.load_quality_report(f.games_raw(), f.media_raw(), f.trends_raw())
    totals = dict(report.groupBy("table_name").agg(F.sum("rows")).collect())
    assert totals == {"game_attendance": f.games_raw().count(), "media_articles": f.media_raw().count(),
                      "search_interest": f.trends_raw().count()}
    shares = dict(report.groupBy("table_name").agg(F.sum("share")).collect())
    assert all(abs(v - 1) < 1e-9 for v in shares.values())


@pytest.mark.parametrize("name", FOLDERS)
def test_group_means_compose_to_overall_mean(spark, name):
    games = sl.eligible(Feeds(spark, data_folder(name)).games())
    overall = games.agg(F.avg("attendance")).first()[0]
    per_year = bd.attendance_by_year_and_type(games)
    weighted = per_year.agg(F.sum(F.col("games") * F.col("avg_attendance")) / F.sum("games")).first()[0]
    assert weighted == pytest.approx(overall, rel=1e-12)
    rollup = bd.attendance_rollup(games)
    top = rollup.where("level = 2").first()
    assert top.games == games.count()
    level1 = rollup.where("level = 1").agg(F.sum("games")).first()[0]
    assert level1 == games.count()


@pytest.mark.parametrize("name", FOLDERS)
def test_overlay_months_are_the_union_of_both_sides(spark, name):
    f = Feeds(spark, data_folder(name))
    games, trends = f.games(), f.trends()
    overlay = ov.search_overlay(games, trends)
    att = {r.month for r in ov.monthly_attendance(sl.scoped(games, sl.Selection())).collect()}
    sig = {r.month for r in ov.monthly_interest(trends, sl.Selection(), sl.year_bounds(games, sl.Selection())).collect()}
    months = [r.month for r in overlay.collect()]
    assert len(months) == len(set(months)) and set(months) == att | sig


@pytest.mark.parametrize("name", FOLDERS)
def test_weekday_profile_always_has_seven_rows(spark, name):
    games = Feeds(spark, data_folder(name)).games()
    for sel in (sl.STANDARD_SELECTION, sl.Selection(game_types=[])):
        assert m.weekday_profile(spark, sl.selected(games, sel)).count() == 7


def test_results_do_not_depend_on_partitioning(spark):
    games = sl.eligible(Feeds(spark, data_folder("odd")).games())
    a = sorted((tuple(r) for r in bd.attendance_by_year_and_type(games).collect()), key=repr)
    b = sorted((tuple(r) for r in bd.attendance_by_year_and_type(games.repartition(13, "game_id")).collect()),
               key=repr)
    assert [x[:3] for x in a] == [x[:3] for x in b]
    assert all(abs(x[3] - y[3]) < 1e-6 for x, y in zip(a, b))
