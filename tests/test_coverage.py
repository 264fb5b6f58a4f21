"""News coverage against hand-worked cases; all headlines, teams and outlets are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from turnstile.operators import media as md
from turnstile.operators import overlay as ov
from turnstile.operators import teams as tm
from turnstile.operators.selection import Selection

MAY, JUNE, JULY = dt.date(2023, 5, 1), dt.date(2023, 6, 1), dt.date(2023, 7, 1)


@pytest.fixture(scope="module")
def media(spark):
    rows = [("Owls beat BEARS", MAY, "A"), ("Owls beat BEARS", MAY, "A"), ("Snowowls land", MAY, "B"), ("Los Zorrós", MAY, "A"),
            ("Los Zorros", JUNE, None), ("ow", JUNE, "B"), ("", JUNE, "A"), (None, JUNE, "A")]
    return spark.createDataFrame(rows, "title string, month date, media_name string")


def mentions(df):
    return {(r.team, r.month): r.mentions for r in df.collect()}


def games(spark, rows):
    return spark.createDataFrame(rows, "home_team string, month date, attendance double")


def test_headlines_name_teams_inside_words_and_by_accents(spark, media):
    teams = spark.createDataFrame([("Owls",), ("Owls",), ("bears",), ("Zorrós",), ("Foxes",), (None,)], "team string")
    matches = md.headline_team_matches(media, teams)
    assert mentions(matches) == {("Owls", MAY): 3, ("bears", MAY): 2, ("Zorrós", MAY): 1}
    played = games(spark, [("Owls", MAY, 100.0), ("Owls", MAY, 300.0), ("Foxes", MAY, 200.0), (None, MAY, 900.0), ("Foxes", JUNE, 50.0)])
    found = {(r.team, r.month): tuple(r)[2:] for r in md.team_coverage_share(played, matches).collect()}
    assert found == {("Owls", MAY): (3, 6, 0.5, 2), ("bears", MAY): (2, 6, 2 / 6, None), ("Zorrós", MAY): (1, 6, 1 / 6, None),
                     ("Foxes", MAY): (0, 6, 0.0, 1), ("Foxes", JUNE): (0, 0, None, 1)}


def test_an_empty_name_is_in_every_headline(spark, media):
    for names in ([("",)], [("",), ("Owls",)]):
        got = mentions(md.headline_team_matches(media, spark.createDataFrame(names, "team string")))
        assert (got["", MAY], got["", JUNE]) == (4, 3) and len(got) == len(names) + 1
    assert md.headline_team_matches(media, spark.createDataFrame([], "team string")).count() == 0


def test_outlets_beside_attendance(spark, media):
    played = [(MAY, 2023, "Owls", 100.0), (MAY, 2023, None, 300.0), (JUNE, 2023, "Team Aurora", 900.0), (JULY, 2023, "Owls", 50.0)]
    played = spark.createDataFrame(played, "month date, year int, home_team string, attendance double").withColumn("away_team", F.lit(None).cast("string"))
    articles = media.unionByName(spark.createDataFrame([("x", dt.date(1999, 1, 1), "A")], media.schema)).withColumn("published_at", F.col("month"))
    found = ov.media_overlay_by_outlet(played, articles)
    assert {tuple(r) for r in found.collect()} == {
        (MAY, "A", 200.0, 3, 4, 0.75), (MAY, "B", 200.0, 1, 4, 0.25), (JUNE, "A", None, 2, 4, 0.5), (JUNE, "B", None, 1, 4, 0.25),
        (JUNE, None, None, 1, 4, 0.25), (JULY, None, 50.0, None, None, None)}
    early = ov.media_overlay_by_outlet(played, articles, Selection(years=(1999, 1999)))
    assert {(r.month, r.media_name) for r in early.collect()} == {(dt.date(1999, 1, 1), "A"), (MAY, None), (JULY, None)}


def test_coverage_of_the_week_before_a_game(spark):
    day = dt.datetime(2023, 5, 10)
    played = [(1, day.date(), "Owls", 10.0), (2, dt.date(2023, 5, 12), "Owls", 20.0), (3, day.date(), "Foxes", 30.0), (4, day.date(), None, 40.0)]
    news = [(n, day - dt.timedelta(hours=h), title) for n, (h, title) in enumerate(
        [(0, "owls play today"), (1, "OWLS tomorrow"), (24 * 7, "Owls in a week"), (24 * 7 + 1, "Owls too early"), (30, None), (-30, "Owls won")])]
    news += [(100 + n, day - dt.timedelta(days=3), "One Owls story, told often") for n in range(2000)]
    found = md.pregame_coverage(spark.createDataFrame(played, "game_id long, game_date date, home_team string, attendance double"),
                                spark.createDataFrame(news, "id long, published_at timestamp_ntz, title string"))
    assert {tuple(r) for r in found.collect()} == {(1, day.date(), "Owls", 10.0, 2002), (2, dt.date(2023, 5, 12), "Owls", 20.0, 2003),
                                                   (3, day.date(), "Foxes", 30.0, 0)}


def stories(rows):
    """Stories of (id, time, headline, outlet) rows, article by article."""
    found, open_ = [], {}
    for i, at, headline, outlet in sorted(rows, key=lambda r: (r[1], r[0])):
        story = open_.get(headline)
        if not story or at - story[-1][0] > dt.timedelta(hours=48):
            story = open_[headline] = []
            found.append((headline, story))
        story.append((at, outlet))
    out = set()
    for headline, story in found:
        names = [o for _, o in story if o is not None]
        outlets = {o.strip().lower() for o in names}
        if len(outlets) >= 2:
            out.add((headline, story[0][0], story[-1][0], len(story), len(outlets), names[0]))
    return out


def test_stories_end_after_two_days_of_silence(spark):
    rng, start = random.Random(4), dt.datetime(2023, 1, 1, 22)
    rows = [(n, start + dt.timedelta(hours=rng.choice([n, 7 * n, 49 * n])), "owls win", rng.choice(["A", "a ", "B", None])) for n in range(3000)]
    rows += [(5000 + n, start + dt.timedelta(hours=h), "quiet", o) for n, (h, o) in enumerate([(0, "A"), (48, "B"), (97, "B"), (98, None), (150, "C")])]
    rows += [(6000 + n, start, "same time", o) for n, o in enumerate([None, "Z", "Y"])]
    written = [(i, at, rng.choice([h, f" {h.upper()}\t(updated)", h.replace(" ", " \u00a0\n") + "(Updated) "]), o) for i, at, h, o in rows]
    written += [(9000, start, " (updated) ", "A"), (9001, start, "", "B"), (9002, start, None, "C")]
    found = md.syndicated_stories(spark.createDataFrame(written, "id long, published_at timestamp_ntz, title string, media_name string"))
    assert {tuple(r) for r in found.collect()} == stories(rows)


def test_a_story_lasts_while_any_outlet_runs_it(spark):
    day = dt.datetime(2023, 5, 1)
    # A's second article keeps the story open for C, though B came in between and fell silent.
    rows = [(n, day + dt.timedelta(hours=h), "owls win", o) for n, (h, o) in enumerate([(1, "A"), (2, "B"), (23, "A"), (70, "C"), (119, "B"), (120, "C")])]
    found = md.syndicated_stories(spark.createDataFrame(rows, "id long, published_at timestamp_ntz, title string, media_name string"))
    assert {tuple(r) for r in found.collect()} == stories(rows) == {
        ("owls win", rows[0][1], rows[3][1], 4, 3, "A"), ("owls win", rows[4][1], rows[5][1], 2, 2, "B")}


def test_searches_for_a_team_in_any_case_are_averaged(spark):
    games = spark.createDataFrame([("Owls", MAY, 100.0), ("OWLS", MAY, 50.0)], "home_team string, month date, attendance double")
    trends = spark.createDataFrame([("owls", MAY, 10.0), ("Owls", MAY, 20.0), ("owls", MAY, 60.0), ("owls tickets", MAY, 90.0),
                                    ("owls", JUNE, 5.0)], "term string, period date, interest double")
    got = {(r.team, r.month): (r.avg_attendance, r.avg_interest) for r in tm.team_search_vs_attendance(games, trends).collect()}
    assert got == {("Owls", MAY): (100.0, 30.0), ("OWLS", MAY): (50.0, 30.0), ("Owls", JUNE): (None, 5.0), ("OWLS", JUNE): (None, 5.0)}
