"""Games behind every selector value, and names with several spellings; all rows are made up for the tests."""

import datetime as dt
import random

from turnstile.operators import selection as sl
from turnstile.operators.names import name_variants
from turnstile.plans.analysis_jobs import selection_options
from turnstile.plans.feeds import Feeds
from turnstile.sources.feeds import GAMES_RAW_SCHEMA

COLUMNS = ("year", "game_type", "home_team", "away_team", "city", "state", "arena")
LISTS = dict(zip(COLUMNS[1:], ("game_types", "home_teams", "away_teams", "cities", "states", "arenas")))


def games(spark):
    rng = random.Random(9)
    rows = [(rng.randint(2000, 2004), *[rng.choice(["x", "y", None]) for _ in COLUMNS[1:]], dt.date(2001, rng.randint(1, 12), 5), 1.0)
            for _ in range(400)] + [(1990, "x", "Team Aurora", None, None, None, "all-star", dt.date(1990, 7, 1), 1.0)]
    return spark.createDataFrame(rows, "year int, " + ", ".join(f"{c} string" for c in COLUMNS[1:]) + ", game_date date, attendance double")


def test_each_value_counts_the_games_that_choosing_it_alone_would_give(spark):
    table = games(spark).cache()
    for sel in (sl.Selection(), sl.Selection(years=(2001, 2002), game_types=["x"], states=["y", None], include_offseason=False), sl.Selection(arenas=[])):
        found = {(r.selector, r.value): r.games for r in sl.selection_options(table, sel).collect()}
        for (selector, value), count in found.items():
            only = {"years": (int(value), int(value))} if selector == "year" else {LISTS[selector]: [value]}
            assert count == sl.selected(table, sl.replace(sel, **only)).count()
        want = {("year", str(r.year)) for r in sl.year_domain(table).collect()} | {("game_type", r.game_type) for r in sl.game_type_domain(table).collect()}
        assert set(found) == want | {tuple(r) for r in sl.dimension_domains(table).collect()}
        chosen = sum(found["year", str(y)] for y in range(2000, 2005) if sel.years is None or sel.years[0] <= y <= sel.years[1])
        assert chosen == sl.selected(table, sel).count()


def test_further_selections_use_the_stored_games(spark, tmp_path):
    row = (1, "2010", "5", "1", "Playoffs", "Owls", "Foxes", "Alton", "AV", "North Hall", "100", dt.datetime(2020, 1, 1))
    feed, clean = tmp_path / "game_attendance.parquet", str(tmp_path / "clean")
    spark.createDataFrame([row], GAMES_RAW_SCHEMA).write.parquet(str(feed))
    first = selection_options(spark, str(tmp_path), clean=clean).collect()
    spark.createDataFrame([row, row], GAMES_RAW_SCHEMA).write.mode("append").parquet(str(feed))
    assert sorted(first) == sorted(selection_options(spark, str(tmp_path), clean=clean).collect())
    assert {r.games for r in first} == {1} and Feeds(spark, str(tmp_path)).games().count() == 3


def test_spellings_of_one_name(spark):
    rows = [("Red Foxes", "red  foxes ", "Ávila"), ("Red Foxes", "Owls", "avila"), ("b", "B", None), (None, "RED\u00a0FOXES", "x")]
    table = spark.createDataFrame([(h, a, c, None, None, None) for h, a, c in rows], "home_team string, away_team string, city string, state string, arena string, game_type string")
    media = spark.createDataFrame([("Wire",)] * 2 + [("wire",)] * 3 + [("Owls",), (None,)], "media_name string")
    found = {tuple(r) for r in name_variants(table, media).collect()}
    assert found == {("team", "Red Foxes", 2, "Red Foxes"), ("team", "red  foxes ", 1, "Red Foxes"), ("team", "RED\u00a0FOXES", 1, "Red Foxes"),
                     ("team", "b", 1, "B"), ("team", "B", 1, "B"), ("outlet", "Wire", 2, "wire"), ("outlet", "wire", 3, "wire")}
