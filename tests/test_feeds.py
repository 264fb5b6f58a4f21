"""Reading feeds: binding by header name, missing columns, missing files."""

from __future__ import annotations

import pytest

from turnstile.operators import cleaning
from turnstile.sources import feeds as src


def test_missing_file_gives_empty_typed_table_and_warning(spark, tmp_path):
    with pytest.warns(UserWarning, match="could not read"):
        df = src.read_games(spark, str(tmp_path / "absent.csv"))
    assert df.count() == 0
    assert df.schema == src.GAMES_RAW_SCHEMA
    assert cleaning.load_games(df).columns == list(cleaning.GAME_COLUMNS)


def test_missing_required_column_names_it(spark, tmp_path):
    path = tmp_path / "games.csv"
    path.write_text("year,month,day\n2020,May,1\n")
    with pytest.raises(src.MissingColumnError, match="attendance"):
        src.read_games(spark, str(path))
    trends = tmp_path / "t.csv"
    trends.write_text("Month,Other\n2020-05,3\n")
    with pytest.raises(src.MissingColumnError, match="value"):
        src.read_trends(spark, str(trends), value_col="League", month_col="Month")


def test_columns_bound_by_name_and_quoted_newlines(spark, tmp_path):
    # Made-up articles: columns in an unusual order and a headline spanning two lines.
    path = tmp_path / "media.csv"
    path.write_text('url,title,publish_date,id,media_name\n'
                    'http://x.example/1,"Line one\nline two",2023-05-01,7,Daily A\n'
                    'http://x.example/2,NA,2023-05-02T10:00:00Z,8,Daily B\n')
    rows = cleaning.load_media(src.read_media(spark, str(path))).orderBy("id").collect()
    assert [r.id for r in rows] == [7, 8]
    assert rows[0].title == "Line one\nline two" and rows[0].media_name == "Daily A"
    assert rows[1].title is None  # 'NA' is a missing-value token in CSV exports


def test_extra_columns_pass_through_untouched(spark, tmp_path):
    path = tmp_path / "g.csv"
    path.write_text("Attendance,Year,Month,Day,Home Team,Note\n 8123 ,2019.0,07,19.6,Élstead Foxes ,x\n")
    raw = src.read_games(spark, str(path), rename=src.DASHBOARD_GAME_HEADERS)
    r = cleaning.load_games(raw).first()
    assert (r.attendance, r.year, str(r.game_date), r.home_team) == (8123.0, 2019, "2019-07-19", "Élstead Foxes ")
