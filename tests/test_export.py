"""Header CSV export partitioned by year: exact round trip and per-year rewrites."""

from __future__ import annotations

import datetime as dt
import os

from turnstile.operators import cleaning
from turnstile.sources import feeds as src, sinks

# Made-up venues with the awkward text a CSV writer must survive.
AWKWARD = ["Hall, North", 'The "Big" Dome', "Élstead Arena", "  padded  ", "", None, "two\nlines", "tab\there", "\u0001", "\u0001\u0001", "\u0001x"]


def _games(spark, years):
    rows = []
    for i, name in enumerate(AWKWARD):
        for y in years:
            rows.append((i * 100 + y, str(y), "May", str(i + 1), "Regular Season", name, "Owls", name, "AA", name,
                         str(1000 + i), dt.datetime(y, 5, i + 2, 10, 0, 0, 123456)))
    return cleaning.load_games(spark.createDataFrame(rows, src.GAMES_RAW_SCHEMA))


def _key(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_round_trip_is_exact(spark, tmp_path):
    games = _games(spark, [2019, 2020])
    out = str(tmp_path / "csv")
    sinks.write_csv(games, out, ("year",))
    assert sorted(d for d in os.listdir(out) if d.startswith("year=")) == ["year=2019", "year=2020"]
    back = sinks.read_csv(spark, out, games.schema)
    assert back.schema == games.schema
    assert _key(back.collect()) == _key(games.collect())


def test_rewrite_replaces_only_years_written(spark, tmp_path):
    out = str(tmp_path / "csv")
    sinks.write_csv(_games(spark, [2019, 2020]), out, ("year",))
    newer = _games(spark, [2020]).where("home_team = 'Élstead Arena'")
    sinks.write_csv(newer, out, ("year",))
    back = sinks.read_csv(spark, out, newer.schema)
    assert back.where("year = 2019").count() == len(AWKWARD)
    assert back.where("year = 2020").count() == 1
