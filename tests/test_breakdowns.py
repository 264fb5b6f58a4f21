"""Attendance breakdowns against results worked out by hand; the games are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from turnstile.operators import breakdowns as bd

# (id, date, type, home, away, city, state, arena, attendance). The first row is delivered twice. 2020 has no games.
GAMES = [
    (1, "2018-06-04", "Regular Season", "Owls", "Bears", "Ely", "AA", "Élan", 100.0),  # a Monday
    (1, "2018-06-04", "Regular Season", "Owls", "Bears", "Ely", "AA", "Élan", 100.0),
    (2, "2018-07-08", "Regular Season", "Bears", "Owls", "Oxo", "AA", "Dome", 400.0),  # a Sunday
    (3, "2019-06-03", None, "Owls", None, "Ely", None, "Élan", 300.0),  # a Monday
    (4, "2019-07-01", "Playoffs", None, "Bears", None, None, None, 0.0),  # a Monday
    (5, "2021-06-07", "Playoffs", "Bears", "Owls", "Oxo", "AA", "Dome", 400.0),  # a Monday
]


@pytest.fixture(scope="module")
def games(spark):
    rows = []
    for game_id, day, *rest in GAMES:
        day = dt.date.fromisoformat(day)
        rows.append((game_id, day, day.year, day.replace(day=1), *rest))
    return spark.createDataFrame(rows, "game_id long, game_date date, year int, month date, game_type string, home_team string, "
                                       "away_team string, city string, state string, arena string, attendance double")


def rows(df, *columns):
    found = [tuple(r) for r in df.select(*columns).collect()]
    assert len(found) == len(set(found))
    return set(found)


def day(text):
    return dt.date.fromisoformat(text)


def test_by_weekday_and_type(games):
    assert rows(bd.weekday_by_game_type(games), "game_type", "day_index", "games", "avg_attendance") == {
        ("Regular Season", 0, 2, 100.0), ("Regular Season", 6, 1, 400.0), (None, 0, 1, 300.0), ("Playoffs", 0, 2, 200.0)}


def test_season_calendar_counts_a_repeated_game_once(games):
    assert rows(bd.season_calendar(games), "year", "game_type", "first_date", "last_date", "game_days", "games") == {
        (2018, "Regular Season", day("2018-06-04"), day("2018-07-08"), 2, 2),
        (2019, None, day("2019-06-03"), day("2019-06-03"), 1, 1), (2019, "Playoffs", day("2019-07-01"), day("2019-07-01"), 1, 1),
        (2021, "Playoffs", day("2021-06-07"), day("2021-06-07"), 1, 1)}


def test_rollup_keeps_a_missing_type_apart_from_the_subtotal(games):
    assert rows(bd.attendance_rollup(games), "level", "year", "game_type", "games", "total_attendance", "avg_attendance") == {
        (0, 2018, "Regular Season", 3, 600.0, 200.0), (0, 2019, None, 1, 300.0, 300.0), (0, 2019, "Playoffs", 1, 0.0, 0.0),
        (0, 2021, "Playoffs", 1, 400.0, 400.0), (1, 2018, None, 3, 600.0, 200.0), (1, 2019, None, 2, 300.0, 150.0),
        (1, 2021, None, 1, 400.0, 400.0), (2, None, None, 6, 1300.0, 1300 / 6)}


def test_home_and_away(games):
    assert rows(bd.team_home_away_summary(games), "team", "home_games", "home_avg", "away_games", "away_avg") == {
        ("Owls", 3, 500 / 3, 2, 400.0), ("Bears", 2, 400.0, 3, 200 / 3)}


def test_rankings_start_at_one_and_settle_ties_by_name(spark, games):
    assert rows(bd.arena_ranking(games), "arena", "games", "avg_attendance", "max_attendance", "arena_rank") == {
        ("Dome", 2, 400.0, 400.0, 1), ("Élan", 3, 500 / 3, 300.0, 2)}
    assert rows(bd.team_year_ranking(games), "year", "home_team", "games", "avg_attendance", "year_rank") == {
        (2018, "Bears", 1, 400.0, 1), (2018, "Owls", 2, 100.0, 2), (2019, "Owls", 1, 300.0, 1), (2021, "Bears", 1, 400.0, 1)}
    tied = spark.createDataFrame([("b", 2018, 5.0), ("B", 2018, 5.0), ("a", 2018, 5.0)], "home_team string, year int, attendance double")
    assert rows(bd.team_year_ranking(tied), "home_team", "year_rank") == {("B", 1), ("a", 2), ("b", 3)}


def test_places_as_written(games):
    assert rows(bd.state_city_breakdown(games), "state", "city", "games", "avg_attendance") == {
        ("AA", "Ely", 2, 100.0), ("AA", "Oxo", 2, 400.0), (None, "Ely", 1, 300.0), (None, None, 1, 0.0)}


def test_changes_do_not_skip_gaps(games):
    assert rows(bd.yearly_change(games), "year", "avg_attendance", "prev_avg", "change_pct") == {
        (2018, 200.0, None, None), (2019, 150.0, 200.0, -25.0), (2021, 400.0, None, None)}
    assert rows(bd.monthly_change(games), "month", "avg_attendance", "prev_month_avg", "prev_year_avg") == {
        (day("2018-06-01"), 100.0, None, None), (day("2018-07-01"), 400.0, 100.0, None),
        (day("2019-06-01"), 300.0, None, 100.0), (day("2019-07-01"), 0.0, 300.0, 400.0), (day("2021-06-01"), 400.0, None, None)}


def test_months_against_their_norm(games):
    found = rows(bd.deseasonalized_monthly_attendance(games), "month", "avg_attendance", "seasonal_avg", "deviation", "ratio")
    # June norm: (100 + 100 + 300 + 400) / 4; July norm: (400 + 0) / 2.
    assert found == {(day("2018-06-01"), 100.0, 225.0, -125.0, 100 / 225), (day("2018-07-01"), 400.0, 200.0, 200.0, 2.0),
                     (day("2019-06-01"), 300.0, 225.0, 75.0, 300 / 225), (day("2019-07-01"), 0.0, 200.0, -200.0, 0.0),
                     (day("2021-06-01"), 400.0, 225.0, 175.0, 400 / 225)}


def test_team_by_month(games):
    wide = bd.team_month_matrix(games)
    assert wide.columns == ["home_team", "jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
    assert rows(wide, "home_team", "jan", "jun", "jul") == {("Owls", None, 500 / 3, None), ("Bears", None, 400.0, 400.0)}


def test_shares_count_games_without_a_home_team_in_the_total(games):
    assert rows(bd.team_attendance_share(games), "year", "home_team", "team_attendance", "year_attendance", "share") == {
        (2018, "Owls", 200.0, 600.0, 200 / 600), (2018, "Bears", 400.0, 600.0, 400 / 600),
        (2019, "Owls", 300.0, 300.0, 1.0), (2021, "Bears", 400.0, 400.0, 1.0)}


def test_percentiles_are_values_that_occur(games):
    assert rows(bd.attendance_percentiles(games), "year", "games", "p50", "p90") == {
        (2018, 3, 100.0, 400.0), (2019, 2, 0.0, 300.0), (2021, 1, 400.0, 400.0)}
