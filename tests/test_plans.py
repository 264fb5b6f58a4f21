"""Physical plans: no Python in SQL-expressible jobs, filters reach the scan, aggregation before joins."""

from __future__ import annotations

import pytest

from tests.conftest import data_folder
from turnstile.operators import deliveries as dv
from turnstile.plans import catalog
from turnstile.plans.feeds import Feeds


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
LAZY_JOBS = [
    "search_overlay", "media_overlay", "key_metrics", "trend_monthly", "game_detail", "month_profile",
    "weekday_profile", "attendance_rollup", "team_month_matrix", "attendance_percentiles", "head_to_head",
    "outlet_monthly_top", "team_media_mentions", "team_coverage_vs_attendance", "term_peak_month", "load_quality_report", "corrections_audit",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, name):
    text = plan_text(catalog.JOBS[name](spark, data_folder("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_term_filter_and_pruning_reach_the_scan(spark):
    text = plan_text(catalog.JOBS["search_overlay"](spark, data_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(term), EqualTo(term,pro hoops league)]" in text
    assert "ReadSchema: struct<month:string,term:string,value:string>" in text


def test_overlay_aggregates_before_the_join(spark):
    df = catalog.JOBS["media_overlay"](spark, data_folder("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join FullOuter")
    assert join_at >= 0 and plan.find("Aggregate", join_at) > join_at


def test_current_games_read_only_what_the_job_needs(spark):
    text = plan_text(catalog.JOBS["head_to_head"](spark, data_folder("sf0.001")))
    read = text[text.index("ReadSchema"):]
    assert "home_team" in read and not any(c in read for c in ("city", "state:", "arena", "game_type"))


def test_stories_move_articles_by_id_then_by_headline(spark):
    text = plan_text(catalog.JOBS["syndicated_stories"](spark, data_folder("sf0.001")))
    assert text.count("Exchange ") == 3  # latest fetches, articles counted per day and outlet, those rows by headline
    assert text.count("ReadSchema") == 1 and "url" not in text


def test_coverage_before_games_reads_only_headlines(spark):
    seen = dv.current_articles(Feeds(spark, data_folder("sf0.001")).media_raw(), without=("media_name", "url"))
    assert seen.columns == ["id", "published_at", "title", "mentions", "month", "fetched_at"]
    text = plan_text(seen)
    assert "title" in text and not any(c in text for c in ("media_name", "url"))


def test_articles_move_with_parsed_times(spark):
    text = plan_text(catalog.JOBS["syndicated_stories"](spark, data_folder("sf0.001")))
    moved, read = text[:text.rindex("Exchange ")], text[text.rindex("Exchange "):]
    assert "publish_date" in read and "publish_date" not in moved


def test_coverage_before_games_finds_current_games_once(spark):
    text = plan_text(catalog.JOBS["pregame_coverage"](spark, data_folder("sf0.001")))
    assert "max_by" not in text and "game_attendance" not in text  # the result reads the games that the names came from


def test_clean_tables_replace_parsing_and_prune_years(spark, tmp_path):
    raw = Feeds(spark, data_folder("odd"))
    clean = raw.save_clean(str(tmp_path))
    for a, b in ((raw.games(), clean.games()), (raw.media(), clean.media()), (raw.trends(), clean.trends())):
        assert a.dtypes == b.dtypes and sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    text = plan_text(clean.games().where("year BETWEEN 2010 AND 2012"))
    assert "PartitionFilters: [isnotnull(year" in text
