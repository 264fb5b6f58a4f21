"""Ranking and per-group numbering without single-task windows, checked against plain windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_folder
from turnstile.operators import teams as tm
from turnstile.operators.ranking import global_rank, sequence_within_groups
from turnstile.plans.feed_jobs import current_eligible_games


def test_global_rank_matches_row_number(spark):
    rows = [(f"t{i % 37}", float(i % 11), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "name string, score double, id int").repartition(7)
    order = [F.desc("score"), F.asc("name"), F.asc("id")]
    got = {r.id: r.rank for r in global_rank(df, order).collect()}
    want = {r.id: r.rank for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_sequence_within_groups_with_a_hot_group(spark):
    # One made-up group holds most rows, so it spans several range partitions.
    rows = [("hot" if i % 4 else f"g{i % 9}", dt.date(2020, 1, 1) + dt.timedelta(days=i % 50), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "team string, day date, id int").repartition(5)
    got = sequence_within_groups(df, ["team"], [F.col("day"), F.col("id")])
    w = Window.partitionBy("team").orderBy("day", "id")
    want = {r.id: r.seq for r in df.withColumn("seq", F.row_number().over(w)).collect()}
    assert {r.id: r.seq for r in got.collect()} == want


def test_rolling_attendance_matches_a_window(spark):
    games = current_eligible_games(spark, data_folder("odd"))
    got = {r.game_id: (r.rolling_avg, r.window_games) for r in tm.team_rolling_attendance(games).collect()}
    w = Window.partitionBy("home_team").orderBy("game_date", "game_id").rowsBetween(-4, 0)
    ref = games.where("home_team IS NOT NULL").select(
        "game_id", F.avg("attendance").over(w).alias("a"), F.count(F.lit(1)).over(w).alias("n"))
    want = {r.game_id: (r.a, r.n) for r in ref.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k][0] - want[k][0]) < 1e-6 and got[k][1] == want[k][1] for k in want)


def test_rolling_attendance_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(tm, "GAMES_PER_BLOCK", 7)
    rows = [(n, "Owls" if n % 5 else "Bears", dt.date(2020, 1, 1) + dt.timedelta(days=n), float(n * n % 101)) for n in range(200)]
    games = spark.createDataFrame(rows, "game_id long, home_team string, game_date date, attendance double")
    for window in (1, 5, 12):
        want = {}
        for team in ("Owls", "Bears"):
            crowds = [(r[0], r[3]) for r in rows if r[1] == team]
            for at, (game, _) in enumerate(crowds):
                part = [c for _, c in crowds[max(0, at - window + 1):at + 1]]
                want[game] = (round(sum(part) / len(part), 6), len(part))
        got = tm.team_rolling_attendance(games, window).collect()
        assert len(got) == len(want) and {r.game_id: (round(r.rolling_avg, 6), r.window_games) for r in got} == want


def test_running_total_within_groups_with_a_hot_group(spark):
    from turnstile.operators.ranking import running_total_within_groups

    # Made-up counts: one group holds most rows.
    rows = [("hot" if i % 5 else f"g{i % 7}", i, (i * 37) % 11) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, pos int, n long").repartition(6)
    got = {r.pos: r.running_total for r in running_total_within_groups(df, ["grp"], [F.col("pos")], "n").collect()}
    w = Window.partitionBy("grp").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    want = {r.pos: r.t for r in df.select("pos", F.sum("n").over(w).alias("t")).collect()}
    assert got == want
