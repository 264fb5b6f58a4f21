"""Versions of games over time against the current games at every moment; all deliveries are made up for the tests."""

import datetime as dt
import random

import pytest

from turnstile.operators import deliveries as dv
from turnstile.operators import ranking
from turnstile.operators.ranking import previous_within_groups
from turnstile.sources.feeds import GAMES_RAW_SCHEMA
from pyspark.sql import functions as F

START = dt.datetime(2020, 6, 1)
PLACE = ("Regular Season", "Owls", "Foxes", "Alton", "AA", "North Hall")


def delivery(game, attendance, hour, day="1"):
    return (game, "2020", "June", day, *PLACE, attendance, START + dt.timedelta(hours=hour))


def spans(history):
    return sorted((r.game_id, r.attendance, (r.valid_from - START).total_seconds() / 3600,
                   r.valid_to and (r.valid_to - START).total_seconds() / 3600) for r in history.collect())


def test_versions_of_a_game(spark):
    rows = [delivery(1, "100", 1), delivery(1, " 100.0 ", 2), delivery(1, "n/a", 3), delivery(1, "--", 4), delivery(1, "100", 5),
            delivery(2, "TBD", 1), delivery(2, "7", 2), delivery(2, "7", 2), delivery(2, "7", 3, day="2"), delivery(3, "TBD", 1)]
    random.Random(1).shuffle(rows)
    found = dv.game_history(spark.createDataFrame(rows, GAMES_RAW_SCHEMA))
    assert spans(found) == [(1, 100.0, 1, 3), (1, 100.0, 5, None), (2, 7.0, 2, 3), (2, 7.0, 3, None)]
    assert dv.game_history(spark.createDataFrame([], GAMES_RAW_SCHEMA)).count() == 0


@pytest.mark.parametrize("large_group", [500, 10_000])  # the first game is spread over tasks, or not
def test_history_shows_the_current_games_of_any_moment(spark, monkeypatch, large_group):
    monkeypatch.setattr(ranking, "LARGE_GROUP", large_group)
    rng = random.Random(6)
    rows = [delivery(0, rng.choice(["5", "6", "x"]), h) for h in range(2000)]  # one game holds most deliveries
    rows += [delivery(g, rng.choice(["5", "6", "x"]), rng.randrange(2000)) for g in range(1, 60) for _ in range(rng.randint(1, 6))]
    rows = list({(r[0], r[-1]): r for r in rows}.values())
    raw = spark.createDataFrame(rows + rows[:500], GAMES_RAW_SCHEMA).repartition(8).cache()
    history = dv.game_history(raw).cache()
    for hour in (0, 3, 700, 1500, 1999):
        at = F.lit(START + dt.timedelta(hours=hour)).cast("timestamp_ntz")
        held = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        then = dv.current_games(raw.where(F.col("ingested_at") <= at))
        columns = [c for c in then.columns if c != "ingested_at"]
        assert sorted(map(tuple, held.select(columns).collect())) == sorted(map(tuple, then.select(columns).collect()))


def test_the_rows_before_and_after_are_found_across_partitions(spark):
    rows = [(g, n, str(n * 3)) for g in ("a", "b") for n in range(500)] + [("c", 1, None), ("c", 2, "x")]
    df = spark.createDataFrame([*rows, (None, 1, "y")], "g string, n int, v string").repartition(5)
    for spread in (True, False):
        found = previous_within_groups(df, ["g"], [F.col("n")], ["n", "v"], spread=spread)
        before = {(r.g, r.n): r.previous and tuple(r.previous) for r in found.collect()}
        assert before == {(g, n): (n - 1, str(n * 3 - 3)) if n else None for g in ("a", "b") for n in range(500)} | {("c", 1): None, ("c", 2): (1, None)}
        found = previous_within_groups(df, ["g"], [F.col("n")], ["n"], "next", following=True, spread=spread)
        after = {(r.g, r.n): r.next and r.next.n for r in found.collect()}
        assert after == {(g, n): n + 1 if n < 499 else None for g in ("a", "b") for n in range(500)} | {("c", 1): 2, ("c", 2): None}


def test_deliveries_are_moved_once(spark):
    raw = spark.createDataFrame([delivery(1, "100", 1), delivery(1, "7", 2), delivery(2, "TBD", 1)], GAMES_RAW_SCHEMA)
    plan = dv.game_history(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1


def test_history_of_deliveries_without_id_time_or_texts(spark, monkeypatch):
    rows = [delivery(None, "100", 1), delivery(None, "100", 2), delivery(None, "8", 3), delivery(2, "7", 2)[:-1] + (None,), delivery(2, "7", 4),
            delivery(2, "9", 5), delivery(3, None, 1), (4, "2020", "June", "1", *[None] * 6, "5", START), (4, "2020", "June", "1", *[None] * 6, "5", START)]
    raw = spark.createDataFrame(rows, GAMES_RAW_SCHEMA)
    hour = lambda n: START + dt.timedelta(hours=n)  # deliveries without a game id are in no history
    expected = {(2, 7.0, None, hour(5)), (2, 9.0, hour(5), None), (4, 5.0, START, None)}
    for large_group in (10_000, 1):
        monkeypatch.setattr(ranking, "LARGE_GROUP", large_group)
        found = dv.game_history(raw).collect()
        assert {(r.game_id, r.attendance, r.valid_from, r.valid_to) for r in found} == expected and len(found) == len(expected)


def test_large_groups_are_found(spark, monkeypatch):
    monkeypatch.setattr(ranking, "LARGE_GROUP", 3)
    rows = [(g,) for g, n in (("a", 3), ("b", 4), (None, 5), ("c", 6), ("d", 7)) for _ in range(n)]
    assert ranking.large_groups(spark.createDataFrame(rows, "g string"), "g") == ["d", "c", "b"]
