"""Feeds without rows, cells at the edge of what parses, short series and long chains; all rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from turnstile.functions.parsing import parse_number
from turnstile.operators.models import interest_forecast
from turnstile.operators.teams import team_matchup_components
from turnstile.plans import feed_jobs, stream_jobs
from turnstile.sources import feeds as src


@pytest.mark.parametrize("job", [feed_jobs.load_games, feed_jobs.load_media, feed_jobs.export_clean_games])
def test_loads_of_a_missing_feed_are_empty_and_typed(spark, tmp_path, job):
    found = job(spark, str(tmp_path))
    assert found.count() == 0 and len(found.columns) >= 8


@pytest.mark.parametrize("job, table", [(feed_jobs.load_games, "game_attendance"), (feed_jobs.load_media, "media_articles"),
                                        (feed_jobs.load_search_trends, "search_interest")])
def test_loads_of_a_broken_file_are_empty_and_typed(spark, tmp_path, job, table):
    (tmp_path / f"{table}.parquet").write_bytes(b"PAR1 cut off, made up for the test")
    with pytest.warns(UserWarning, match="could not read"):
        assert job(spark, str(tmp_path)).count() == 0


def test_ingest_before_the_first_file_gives_an_empty_table(spark, tmp_path):
    (tmp_path / "game_attendance.parquet").mkdir()
    assert stream_jobs.stream_game_ingest(spark, str(tmp_path)).count() == 0


def test_missing_cells_of_a_csv_export_are_null(spark, tmp_path):
    cells = ["None", "nan", "NaN", "n/a", "#N/A", "Owls", "none"]
    (tmp_path / "games.csv").write_text("year,month,day,attendance,home_team\n" + "".join(f"2020,5,1,10,{c}\n" for c in cells))
    found = src.read_games(spark, str(tmp_path / "games.csv")).collect()
    assert [r.home_team for r in found] == [None] * 5 + ["Owls", "none"]


def test_loads_of_rejected_rows_alone_are_empty(spark, tmp_path):
    row = (1, "TBD", None, "x", *[None] * 6, "n/a", dt.datetime(2020, 1, 1))
    spark.createDataFrame([row], src.GAMES_RAW_SCHEMA).write.parquet(str(tmp_path / "game_attendance.parquet"))
    assert feed_jobs.load_games(spark, str(tmp_path)).count() == 0
    assert feed_jobs.export_clean_games(spark, str(tmp_path)).count() == 0


def test_numbers_too_large_are_null_and_unicode_blanks_are_trimmed(spark):
    cells = spark.createDataFrame([("1e999",), ("-1e999",), (" 8123 ",), ("",), (None,)], "v string")
    assert [r[0] for r in cells.select(parse_number(F.col("v"))).collect()] == [None, None, 8123.0, None, None]


def test_series_of_any_length_get_a_forecast(spark):
    rows = [("pro hoops league", f"r{n}", dt.date(2000 + m // 12, m % 12 + 1, 1), 40.0 + (m % 12))
            for n in (1, 12, 60) for m in range(n)]
    found = interest_forecast(spark.createDataFrame(rows, "term string, geo string, period date, interest double")).collect()
    assert len(found) == 36 and all(r.lower + 1 < r.forecast < r.upper - 1 for r in found)
    long = [r for r in found if r.geo == "r60"]
    assert all(abs(r.forecast - (39 + r.period.month)) < 3 for r in long)


def test_a_chain_of_300_teams_is_one_component(spark):
    rows = [(f"t{n:03}", f"t{n + 1:03}") for n in range(299)] + [("alone", None)]
    found = team_matchup_components(spark.createDataFrame(rows, "home_team string, away_team string")).collect()
    assert {(r.component, r.component_size) for r in found} == {("t000", 300), ("alone", 1)} and len(found) == 301
