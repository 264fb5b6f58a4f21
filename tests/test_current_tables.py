"""Keyed current tables and the streaming jobs: latest delivery wins, whatever the batches."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from turnstile.operators import cleaning, deliveries as dv
from turnstile.plans.feed_jobs import games_table
from turnstile.sources import feeds as src
from turnstile.streaming import jobs as sj

T0 = dt.datetime(2020, 6, 1, 12, 0, 0)


def t(hours: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


# Made-up deliveries. Game 1 is corrected; game 2's latest delivery is unusable;
# game 3 is redelivered unchanged; game 4's older version arrives last;
# game 5 has a NULL home team.
ROW = ("2020", "June", "1", "Regular Season", "Owls", "Foxes", "Alton", "AA", "North Hall")
B1 = [
    (1, *ROW, "100", t(1)),
    (2, *ROW, "200", t(1)),
    (3, *ROW, "300", t(1)),
    (4, *ROW, "450", t(5)),
]
B2 = [
    (1, *ROW, "150", t(2)),
    (2, *ROW, "n/a", t(2)),
    (3, *ROW, "300", t(1)),
    (4, *ROW, "400", t(3)),
    (5, "2020", "June", "2", "Playoffs", None, "Owls", None, None, None, "500", t(4)),
]
WANT = {1: 150.0, 3: 300.0, 4: 450.0, 5: 500.0}


def raw(spark, rows):
    return spark.createDataFrame(rows, src.GAMES_RAW_SCHEMA)


def attendance_by_game(df):
    return {r.game_id: r.attendance for r in df.select("game_id", "attendance").collect()}


def test_latest_delivery_wins_in_one_pass(spark):
    assert attendance_by_game(dv.current_games(raw(spark, B1 + B2))) == WANT


def test_batch_split_order_and_replay_do_not_matter(spark, tmp_path):
    for i, batches in enumerate(([B1 + B2], [B1, B2], [B2, B1], [B1, B2, B1, B2])):
        table = games_table(spark, str(tmp_path / f"t{i}"))
        for rows in batches:
            table.merge(raw(spark, rows))
        current = table.current()
        assert attendance_by_game(current) == WANT
        assert current.columns == list(cleaning.GAME_COLUMNS)


def test_batches_merged_into_a_condensed_table_count(spark, tmp_path):
    table = games_table(spark, str(tmp_path / "t"))
    assert table.current().count() == 0
    table.merge(raw(spark, B2))
    table.merge(raw(spark, B2))
    table = table.condensed(str(tmp_path / "condensed"))
    assert spark.read.parquet(table.root).count() == len(B2)
    late = (6, *ROW, "600", t(1))  # an old delivery of a game not seen so far
    table.merge(raw(spark, B1 + [late]))
    assert attendance_by_game(table.current()) == WANT | {6: 600.0}
    table = table.condensed(str(tmp_path / "again"))
    assert spark.read.parquet(table.root).count() == 6 and attendance_by_game(table.current()) == WANT | {6: 600.0}


def test_a_stream_with_a_new_checkpoint_adds_to_the_table(spark, tmp_path):
    root = str(tmp_path / "table")
    for n, rows in enumerate((B1, B2)):
        source = tmp_path / f"deliveries-{n}"
        os.makedirs(source)
        _write_file(spark, rows, source / "part.parquet")
        sj.current_games(spark, str(source), root, str(tmp_path / f"checkpoint-{n}")).awaitTermination()
    assert attendance_by_game(games_table(spark, root).current()) == WANT


def _write_file(spark, rows, path):
    pdf = raw(spark, rows).toPandas()
    pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), path, coerce_timestamps="us")


def test_streams_resume_from_checkpoint_and_apply_each_row_once(spark, tmp_path):
    source = tmp_path / "deliveries"
    os.makedirs(source)
    _write_file(spark, B1, source / "part-1.parquet")
    root = str(tmp_path / "work")
    runs = [
        lambda: sj.ingest_games(spark, str(source), f"{root}/ingest", f"{root}/ck_ingest"),
        lambda: sj.current_games(spark, str(source), f"{root}/current", f"{root}/ck_current"),
        lambda: sj.monthly_attendance(spark, str(source), f"{root}/monthly", f"{root}/ck_monthly"),
    ]
    for run in runs:
        run().awaitTermination()
    _write_file(spark, B2, source / "part-2.parquet")
    for run in runs:  # a restart: only the new file is processed
        run().awaitTermination()
    for run in runs:  # nothing new: nothing changes
        run().awaitTermination()

    clean = sj.read_ingested(spark, f"{root}/ingest", "clean")
    assert clean.count() == cleaning.load_games(raw(spark, B1 + B2)).count()
    rejected = sj.read_ingested(spark, f"{root}/ingest", "quarantine")
    assert [r.reason for r in rejected.collect()] == ["attendance"]
    assert attendance_by_game(games_table(spark, f"{root}/current").current()) == WANT
    monthly = sj.read_running(spark, f"{root}/monthly", ["month"], "games").collect()
    assert [(r.month, r.games) for r in monthly] == [(dt.date(2020, 6, 1), 8)]


# Made-up article fetches: article 10 is refetched with an updated title; article 11's
# latest fetch has an unusable date; article 12 is published long before it is fetched.
A1 = [
    (10, "2021-05-01 09:00:00", "Opener", "Daily A", "http://a.example/10", t(1)),
    (11, "2021-05-02", "Trade", "Daily B", "http://b.example/11", t(1)),
]
A2 = [
    (10, "2021-05-01T09:00:00Z", "Opener (updated)", "Daily A", "http://a.example/10", t(2)),
    (11, "not a date", "Trade", "Daily B", "http://b.example/11", t(2)),
    (12, "2019-06-03 10:00:00", "Archive", None, None, t(3)),
]


def test_article_streams_resume_and_count_each_row_once(spark, tmp_path):
    from turnstile.plans.feed_jobs import articles_table

    source = tmp_path / "fetches"
    os.makedirs(source)

    def write(rows, path):
        pdf = spark.createDataFrame(rows, src.MEDIA_RAW_SCHEMA).toPandas()
        pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), path, coerce_timestamps="us")

    write(A1, source / "part-1.parquet")
    root = str(tmp_path / "work")
    runs = [
        lambda: sj.current_articles(spark, str(source), f"{root}/current", f"{root}/ck_current"),
        lambda: sj.monthly_mentions(spark, str(source), f"{root}/mentions", f"{root}/ck_mentions"),
    ]
    for run in runs:
        run().awaitTermination()
    write(A2, source / "part-2.parquet")
    for run in runs:
        run().awaitTermination()

    current = {r.id: r.title for r in articles_table(spark, f"{root}/current").current().collect()}
    assert current == {10: "Opener (updated)", 12: "Archive"}
    counts = {(str(r.month), r.media_name): r.mentions for r in sj.read_running(spark, f"{root}/mentions", ["month", "media_name"], "mentions").collect()}
    assert counts == {("2021-05-01", "Daily A"): 2, ("2021-05-01", "Daily B"): 1, ("2019-06-01", None): 1}
    # The second batch wrote only what it changed: two of the three counts.
    assert spark.read.parquet(f"{root}/mentions").count() == 4


def test_latest_fetch_of_articles_without_id_time_or_texts(spark):
    # Made-up fetches.
    rows = [(1, "2023-05-01", "old", "A", None, t(1)), (1, "2023-05-02", None, None, None, t(2)), (1, "2023-05-03", "untimed", "A", None, None),
            (2, "2023-05-01", "good", "B", None, t(1)), (2, "TBD", "no time", "B", None, t(2)), (3, "2023-05-01", "never fetched", "C", None, None),
            (None, "2023-05-04", "first", "D", None, t(1)), (None, "2023-05-05", "second", "D", None, t(3)), (4, None, "x", "E", None, t(1))]
    found = dv.current_articles(spark.createDataFrame(rows + rows[:2], src.MEDIA_RAW_SCHEMA))
    assert found.columns == list(cleaning.MEDIA_COLUMNS)
    assert {(r.id, r.published_at.day, r.title, r.media_name, r.fetched_at) for r in found.collect()} == {(1, 2, None, None, t(2)), (None, 5, "second", "D", t(3))}
