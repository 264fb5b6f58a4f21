"""A small invented scenario, read from CSV files with the dashboard's CSV export headers.

All rows below are made up for this test. Games: the last five rows must be
dropped (thousands separator, blank attendance, June 31, blank month,
non-numeric year). Articles: a duplicate counted twice, a bad date, a year
outside the games' range. Search: a repeated month (averaged), '<1' and a
bad month. The all-star sides here are 'Team South' and 'Team North'.
"""

from __future__ import annotations

import datetime as dt

import pytest

from turnstile.operators import cleaning, metrics as m, overlay as ov, selection as sl
from turnstile.sources import feeds as src

GAMES_CSV = """Year,Month,Day,Game Type,Home Team,Away Team,City,State,Arena,Attendance
2023,October,8,Playoffs,Foxes,Owls,Brill,BB,South Hall,12000
2023,May,19,Regular Season,Owls,Foxes,Alton,AA,North Hall,8000
2023,May,19,Regular Season,Foxes,Bears,Brill,BB,South Hall,6000
2023,May,21,Regular Season,Owls,Bears,Alton,AA,North Hall,10000
2023,July,15,All-Star,Team North,Owls,Alton,AA,North Hall,15000
2024,April,30,Preseason,Bears,Owls,Corby,AA,East Hall,3000
2024,May,14,Regular Season,Bears,Foxes,Corby,AA,East Hall,12000
2024,May,18,Regular Season,Owls,Foxes,Alton,AA,North Hall,0
2024,July,20,All-Star,Owls,Team South,Alton,AA,North Hall,16000
2024,June,1,Regular Season,Owls,Foxes,Alton,AA,North Hall,"9,500"
2024,June,2,Regular Season,Owls,Foxes,Alton,AA,North Hall,
2024,June,31,Regular Season,Owls,Foxes,Alton,AA,North Hall,7000
2024,,3,Regular Season,Owls,Foxes,Alton,AA,North Hall,7000
TBD,June,4,Regular Season,Owls,Foxes,Alton,AA,North Hall,7000
"""

MEDIA_CSV = """id,publish_date,title,media_name,url
1,2023-05-01 09:00:00,"Opener, previewed",Daily A,http://a.example/1
2,2023-05-31 23:59:59,Month end,Daily B,http://b.example/2
2,2023-05-31 23:59:59,Month end,Daily B,http://b.example/2
3,2023-12-10 12:00:00,Winter trade,Daily A,http://a.example/3
4,not a date,Broken,Daily A,http://a.example/4
5,2022-06-01 08:00:00,Too early,Daily B,http://b.example/5
6,2024-05-15 18:30:00,Sellout,Daily B,http://b.example/6
"""

TRENDS_CSV = """Month,League
2023-05,10
2023-05,20
2023-06,<1
2024-01,5
2024-05,90
bad,7
"""

STARS = ("Team South", "Team North")
DEFAULT = sl.Selection(excluded_teams=STARS)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    for name, text in (("games.csv", GAMES_CSV), ("media.csv", MEDIA_CSV), ("search.csv", TRENDS_CSV)):
        (folder / name).write_text(text)
    games = cleaning.load_games(src.read_games(spark, str(folder / "games.csv"), rename=src.DASHBOARD_GAME_HEADERS))
    media = cleaning.load_media(src.read_media(spark, str(folder / "media.csv")))
    trends = cleaning.load_search_trends(src.read_trends(spark, str(folder / "search.csv"), value_col="League",
                                                         month_col="Month"))
    return games, media, trends


def test_clean_row_counts(feeds):
    games, media, trends = feeds
    assert (games.count(), media.count(), trends.count()) == (9, 6, 4)


def test_key_metrics(feeds):
    games, _, _ = feeds
    r = m.key_metrics(sl.selected(games, DEFAULT)).first()
    assert (r.total_games, r.max_attendance, r.min_attendance, r.avg_label) == (7, 12000.0, 0.0, "7,286")
    assert r.avg_attendance == pytest.approx(51000 / 7)
    r = m.key_metrics(sl.selected(games, DEFAULT.in_season())).first()
    assert (r.total_games, r.avg_attendance, r.max_attendance, r.min_attendance) == (6, 8000.0, 12000.0, 0.0)


def test_empty_selection_metrics(feeds):
    games, _, _ = feeds
    r = m.key_metrics(sl.selected(games, sl.Selection(game_types=[], excluded_teams=STARS))).first()
    assert (r.total_games, r.avg_attendance, r.max_attendance, r.avg_label) == (0, None, None, None)


def test_trends(feeds):
    games, _, _ = feeds
    sel = sl.selected(games, DEFAULT)
    assert dict(m.attendance_trend(sel, "yearly").collect()) == {2023: 9000.0, 2024: 5000.0}
    assert dict(m.attendance_trend(sel, "monthly").collect()) == {
        d("2023-05-01"): 8000.0, d("2023-10-01"): 12000.0, d("2024-04-01"): 3000.0, d("2024-05-01"): 6000.0}
    daily = dict(m.attendance_trend(sel, "daily").collect())
    assert len(daily) == 6 and daily[d("2023-05-19")] == 7000.0


def test_breakdowns(spark, feeds):
    games, _, _ = feeds
    sel = sl.selected(games, DEFAULT)
    ranking = [tuple(r) for r in m.home_team_ranking(sel).orderBy("team_rank").collect()]
    assert ranking == [("Foxes", 9000.0, 1), ("Bears", 7500.0, 2), ("Owls", 6000.0, 3)]
    week = [tuple(r) for r in m.weekday_profile(spark, sel).orderBy("day_index").collect()]
    assert week == [(0, "Monday", None), (1, "Tuesday", 7500.0), (2, "Wednesday", None), (3, "Thursday", None),
                    (4, "Friday", 7000.0), (5, "Saturday", 0.0), (6, "Sunday", 11000.0)]
    prof = [tuple(r) for r in m.month_profile(sl.scoped(games, DEFAULT)).orderBy("month_index").collect()]
    assert prof == [(4, "Apr", 3000.0), (5, "May", 7200.0), (10, "Oct", 12000.0)]


def test_max_flag_and_options(feeds):
    games, _, _ = feeds
    flagged = {r.game_date for r in m.game_detail(sl.selected(games, DEFAULT)).where("is_max").collect()}
    assert flagged == {d("2023-10-08"), d("2024-05-14")}
    order = [r.game_type for r in sl.game_type_domain(games).orderBy("first_date", "game_type").collect()]
    assert order == ["Regular Season", "All-Star", "Playoffs", "Preseason"]
    homes = sorted(r.value for r in sl.dimension_domains(games).where("dimension = 'home_team'").collect())
    assert homes == ["Bears", "Foxes", "Owls", "Team North"]


def _overlay(df, signal):
    return {r.month: (r.avg_attendance, r[signal]) for r in df.collect()}


def test_search_overlay(feeds):
    games, _, trends = feeds
    got = _overlay(ov.search_overlay(games, trends, DEFAULT, term="League"), "avg_interest")
    assert got == {d("2023-05-01"): (8000.0, 15.0), d("2023-10-01"): (12000.0, None),
                   d("2024-01-01"): (None, 5.0), d("2024-04-01"): (3000.0, None), d("2024-05-01"): (6000.0, 90.0)}


def test_media_overlays(feeds):
    games, media, _ = feeds
    got = _overlay(ov.media_overlay(games, media, DEFAULT), "total_mentions")
    assert got == {d("2023-05-01"): (8000.0, 3), d("2023-10-01"): (12000.0, None), d("2023-12-01"): (None, 1),
                   d("2024-04-01"): (3000.0, None), d("2024-05-01"): (6000.0, 1)}
    only_2024 = sl.Selection(years=(2024, 2024), excluded_teams=STARS)
    got = _overlay(ov.media_overlay(games, media, only_2024), "total_mentions")
    assert got == {d("2023-05-01"): (8000.0, None), d("2023-10-01"): (12000.0, None),
                   d("2024-04-01"): (3000.0, None), d("2024-05-01"): (6000.0, 1)}
    got = _overlay(ov.media_overlay(games, media, only_2024.in_season()), "total_mentions")
    assert got == {d("2024-05-01"): (6000.0, 1)}


def test_dashboard_bundle_and_hiding_rules(spark, feeds, tmp_path):
    from turnstile.plans.dashboard import build_dashboard, dashboard_summary

    games, media, trends = feeds
    full = build_dashboard(spark, games, media, trends, DEFAULT, term="League")
    assert set(full.results) == {"key_metrics", "trend", "home_team_ranking", "weekday_profile", "month_profile",
                                 "search_overlay", "media_overlay", "game_detail", "media_detail", "trends_detail"}
    rows = dashboard_summary(spark, full, str(tmp_path)).collect()
    summary = {(r.result, r.item, r.measure): r.value for r in rows}
    assert summary[("key_metrics", None, "total_games")] == 7
    assert summary[("trend", "2024", "avg_attendance")] == 5000.0
    assert summary[("game_detail", None, "rows")] == 7
    assert summary[("media_detail", None, "rows")] == 6
    texts = {(r.result, r.measure): r.text for r in rows if r.text}
    assert texts["key_metrics", "avg_label"] == "7,286"
    for name in ("game_detail", "media_detail", "trends_detail"):
        stored = spark.read.parquet(texts[name, "rows"])
        assert sorted(map(str, stored.collect())) == sorted(map(str, full.results[name].collect()))

    empty = build_dashboard(spark, games, media, trends, sl.Selection(game_types=[], excluded_teams=STARS))
    assert empty.results == {} and empty.notices == ["no games match the selection"]
    assert dashboard_summary(spark, empty, str(tmp_path)).count() == 0

    no_signal = build_dashboard(spark, games, media, trends, sl.Selection(years=(2023, 2023), excluded_teams=STARS),
                                term="no such term")
    assert "search_overlay" not in no_signal.results and "media_overlay" in no_signal.results


def test_none_in_a_value_list_matches_null_cells(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "game_type string")
    pick = sl.value_filter(df.game_type, ["a", None])
    assert sorted(r.game_type or "" for r in df.where(pick).collect()) == ["", "a"]
    assert df.where(sl.value_filter(df.game_type, [])).count() == 0
    assert sl.value_filter(df.game_type, None) is None
