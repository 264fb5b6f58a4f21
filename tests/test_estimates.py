"""Approximate results against exact brute force, and models against their stated laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from turnstile.operators import breakdowns as bd, media as md, models as mo, selection as sl
from turnstile.plans.feed_jobs import current_eligible_games
from turnstile.plans.feeds import Feeds

FOLDERS = ("odd", "sf0.01")


@pytest.mark.parametrize("name", FOLDERS)
def test_quantiles_within_one_percent_rank(spark, name):
    games = sl.eligible(Feeds(spark, data_folder(name)).games())
    pdf = games.select("year", "attendance").toPandas()
    for r in bd.approx_attendance_quantiles(games).collect():
        vals = np.sort(pdf.loc[pdf.year == r.year, "attendance"].to_numpy())
        n = len(vals)
        assert r.games == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert (vals < v).sum() <= (q + 0.01) * n and (vals <= v).sum() >= (q - 0.01) * n


@pytest.mark.parametrize("name", FOLDERS)
def test_exact_percentiles_are_nearest_rank(spark, name):
    games = sl.eligible(Feeds(spark, data_folder(name)).games())
    pdf = games.select("year", "attendance").toPandas()
    for r in bd.attendance_percentiles(games).collect():
        vals = np.sort(pdf.loc[pdf.year == r.year, "attendance"].to_numpy())
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            want = vals[int(np.ceil(q * len(vals))) - 1]
            assert v == want


@pytest.mark.parametrize("name", FOLDERS)
def test_distinct_counts_within_five_percent(spark, name):
    media = Feeds(spark, data_folder(name)).media()
    pdf = media.select("media_name", "id", "title", "month").toPandas()
    exact = pdf.dropna(subset=["media_name"]).groupby("media_name")["id"].nunique()
    for r in md.approx_distinct_articles_per_outlet(media).collect():
        assert abs(r.approx_distinct_ids - exact[r.media_name]) <= 0.05 * exact[r.media_name]
        assert r.approx_distinct_ids <= r.articles
    titled = pdf.dropna(subset=["title"]).copy()
    titled["key"] = titled["title"].str.strip().str.lower()
    exact_t = titled.groupby("month")["key"].nunique()
    for r in md.approx_distinct_titles_per_month(media).collect():
        assert abs(r.approx_titles - exact_t[r.month]) <= 0.05 * exact_t[r.month]


@pytest.mark.parametrize("name", FOLDERS)
def test_top_outlets_bounds(spark, name):
    media = Feeds(spark, data_folder(name)).media()
    counts = media.where("media_name IS NOT NULL").groupBy("media_name").count().toPandas()
    n = counts["count"].sum()
    exact = dict(zip(counts.media_name, counts["count"]))
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    top = md.approx_top_outlets(media).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, min(10, len(exact)) + 1))
    listed = {r.media_name for r in top}
    for r in top:
        assert abs(r.approx_articles - exact[r.media_name]) <= 0.001 * n
        assert exact[r.media_name] >= tenth - 0.002 * n
    assert all(o in listed for o, c in exact.items() if c > tenth + 0.002 * n)


@pytest.mark.parametrize("name", FOLDERS)
def test_attendance_model_beats_the_mean_by_a_quarter(spark, name):
    train, test = mo.held_out_split(current_eligible_games(spark, data_folder(name)))
    pred = mo.predict_attendance(train, test).toPandas()
    mean = train.agg(F.avg("attendance")).first()[0]
    rmse = np.sqrt(((pred.actual - pred.predicted) ** 2).mean())
    base = np.sqrt(((pred.actual - mean) ** 2).mean())
    assert np.isfinite(pred.predicted).all()
    assert rmse <= 0.75 * base
    assert len(pred) == test.count()


def test_forecast_beats_seasonal_free_baseline_on_held_out_year(spark):
    trends = Feeds(spark, data_folder("sf0.01")).trends()
    monthly = (trends.where(F.col("term") == "pro hoops league").where(F.col("geo").isNull())
               .groupBy("period").agg(F.avg("interest").alias("y")).toPandas().sort_values("period"))
    cutoff = monthly.period.iloc[-12]
    history = trends.where(F.col("period") < F.lit(cutoff))
    fc = mo.interest_forecast(history, horizon=12).where(F.col("geo").isNull()).toPandas()
    actual = monthly[monthly.period >= cutoff].set_index("period").y
    fc = fc.set_index("period").forecast.reindex(actual.index)
    mae = (fc - actual).abs().mean()
    naive = (monthly[monthly.period < cutoff].y.tail(12).mean() - actual).abs().mean()
    assert mae < naive


def test_clusters_cover_every_team_once(spark):
    games = sl.eligible(Feeds(spark, data_folder("sf0.01")).games())
    out = mo.team_clusters(games, k=3).toPandas()
    teams = games.where("home_team IS NOT NULL").select("home_team").distinct().count()
    assert len(out) == teams == out.home_team.nunique()
    assert set(out.cluster) <= {0, 1, 2} and (out.distance >= 0).all()


def test_sample_estimates_are_close(spark):
    sel = sl.selected(Feeds(spark, data_folder("sf0.1")).games(), sl.STANDARD_SELECTION)
    r = mo.sampled_key_metrics(sel, fraction=0.1, seed=3).first()
    exact = sel.agg(F.count(F.lit(1)).alias("n"), F.avg("attendance").alias("a")).first()
    assert abs(r.est_total_games - exact.n) <= 0.1 * exact.n
    assert r.avg_ci_low - 2 * r.avg_std_error <= exact.a <= r.avg_ci_high + 2 * r.avg_std_error
    assert pd.notna(r.sample_max_attendance)


def test_clusters_are_a_k_means_fixed_point(spark):
    games = sl.eligible(Feeds(spark, data_folder("sf0.01")).games())
    out = mo.team_clusters(games, k=3).toPandas().set_index("home_team")
    prof = mo.team_month_profiles(games).toPandas().set_index("home_team")
    x = prof[[f"m{m}" for m in range(1, 13)]].loc[out.index].to_numpy()
    labels = out.cluster.to_numpy()
    centres = {c: x[labels == c].mean(axis=0) for c in set(labels)}
    for i, team in enumerate(out.index):
        dists = {c: float(np.linalg.norm(x[i] - v)) for c, v in centres.items()}
        assert dists[labels[i]] == pytest.approx(out.distance.iloc[i], abs=1e-6)
        assert dists[labels[i]] <= min(dists.values()) + 1e-9
