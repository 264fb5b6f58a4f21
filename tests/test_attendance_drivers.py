"""What goes along with attendance, against a full least-squares fit; all series are made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from turnstile.operators.models import attendance_drivers, driver_effects


def series(n, seed=0):
    rng = np.random.default_rng(seed)
    months = 24000.0 + np.arange(n) + rng.integers(0, 3)
    search = 50 + 20 * np.sin(months / 2) + rng.normal(0, 3, n)
    media = 1000 + 3 * (months - months[0]) + 4 * search + rng.normal(0, 20, n)
    return months, 8000 + 30 * search - 2 * media + 100 * (months % 12) + rng.normal(0, 50, n), search, media


def full_fit(months, attendance, signal, other):
    line = np.column_stack([signal, other, months - months.mean(), months[:, None] % 12 == np.arange(12)])
    fit = lambda y, x: np.linalg.lstsq(x, y, rcond=None)[0]
    rest = [y - line[:, 1:] @ fit(y, line[:, 1:]) for y in (attendance, signal)]
    return fit(attendance, line)[0], np.corrcoef(*rest)[0, 1]


def test_effects_equal_a_full_fit():
    months, attendance, search, media = series(90)
    found = driver_effects(months, attendance, {"search": search, "media": media})
    for (name, n, *values), pair in zip(found, ((search, media), (media, search))):
        assert n == 90 and values == pytest.approx(full_fit(months, attendance, *pair), rel=1e-6)


def test_effects_that_the_months_do_not_determine_are_null():
    months, attendance, search, media = series(60)
    assert driver_effects(months, attendance, {"search": search, "media": 3 * search + months}) == [("search", 60, None, None), ("media", 60, None, None)]
    flat = driver_effects(months, attendance, {"search": search, "media": 0 * media + 7})
    assert flat[0][2] is not None and flat[1][2:] == (None, None)
    assert [x[2:] for x in driver_effects(months[:13], attendance[:13], {"search": search[:13], "media": media[:13]})] == [(None, None)] * 2
    exact = driver_effects(months, 5 * media + 100 * (months % 12), {"search": search, "media": media})
    assert exact[0][2] == pytest.approx(0, abs=1e-6) and exact[0][3] is None and exact[1][2:] == pytest.approx((5, 1))


def test_only_months_with_all_three_series_count(spark):
    day = lambda n: dt.date(2000 + n // 12, n % 12 + 1, 1)
    _, attendance, search, media = series(48)
    left = [(day(n), float(attendance[n]), float(search[n]) if n else None) for n in range(48)]
    right = [(day(n), None, int(media[n % 48])) for n in range(1, 50)]
    frames = [spark.createDataFrame(rows, f"month date, avg_attendance double, {c}") for rows, c in ((left, "avg_interest double"), (right, "total_mentions long"))]
    found = attendance_drivers(*frames).collect()
    assert [(r.signal, r.months) for r in found] == [("search", 47), ("media", 47)] and None not in found[0]
    assert [tuple(r) for r in attendance_drivers(frames[0].limit(0), frames[1]).collect()] == [("search", 0, None, None), ("media", 0, None, None)]
