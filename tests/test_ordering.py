"""Dashboard results arrive in the order the dashboard shows them."""

from __future__ import annotations

import pytest

from tests.conftest import data_folder
from turnstile.plans import dashboard_jobs as d

ORDERED = [
    ("search_overlay", ["month"]), ("search_overlay_in_season", ["month"]), ("media_overlay", ["month"]),
    ("media_overlay_selected", ["month"]), ("interest_lead_lag", ["lag"]), ("year_domain", ["year"]),
    ("game_type_domain", ["first_date"]), ("trend_daily", ["game_date"]), ("trend_monthly", ["month"]),
    ("trend_yearly", ["year"]), ("home_team_ranking", ["team_rank"]), ("weekday_profile", ["day_index"]),
    ("month_profile", ["month_index"]), ("month_profile_in_season", ["month_index"]),
]


@pytest.mark.parametrize("name,keys", ORDERED)
def test_results_are_ordered(spark, name, keys):
    rows = getattr(d, name)(spark, data_folder("odd")).collect()
    values = [tuple(r[k] for k in keys) for r in rows]
    assert values == sorted(values)


def test_ranking_follows_mean_attendance(spark):
    rows = d.home_team_ranking(spark, data_folder("odd")).collect()
    assert [r.team_rank for r in rows] == list(range(1, len(rows) + 1))
    means = [r.avg_attendance for r in rows]
    assert means == sorted(means, reverse=True)
