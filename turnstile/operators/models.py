"""Learned and statistical models: attendance prediction, search-interest forecast, team clusters, sampling.

Model fitting uses Spark ML (distributed). The forecast fits one small
seasonal regression per search series with numpy inside `applyInPandas`;
a series is bounded by the calendar (one row per month), so no group grows
with the data, and series are spread across tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions import calendar as cal
from turnstile.operators.overlay import LEAGUE_TERM
from turnstile.session import reliable_checkpoint

# Stand-in label for a missing category, so NULL is a value of its own.
MISSING = "∅"

CATEGORICAL_FEATURES = ("home_team", "away_team", "game_type", "month_of_year", "weekday", "year_label")


def game_features(games: DataFrame) -> DataFrame:
    """Categorical features of a game as strings, NULL kept as its own value."""
    return games.select(
        "game_id", F.col("attendance").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in ("home_team", "away_team", "game_type")],
        F.month("game_date").cast("string").alias("month_of_year"),
        cal.day_index(F.col("game_date")).cast("string").alias("weekday"),
        F.col("year").cast("string").alias("year_label"),
        (F.col("year") - 2000).cast("double").alias("year_offset"),
    )


def attendance_model_pipeline(reg_param: float = 0.1) -> Pipeline:
    """One-hot encoded teams, game type, month, weekday and year, plus a linear year term, into ridge regression."""
    indexed = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    onehot = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=[*onehot, "year_offset"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0),
    ])


def predict_attendance(train: DataFrame, test: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """Fit on `train` games only and predict `test` games: game_id, actual, predicted.

    Category labels unseen in training map to an extra bucket, so test rows
    never shape the encoding.
    """
    features = game_features(train).persist()  # read by each fitted stage in turn
    try:
        model = attendance_model_pipeline(reg_param).fit(features)
    finally:
        features.unpersist()
    scored = model.transform(game_features(test))
    return scored.select("game_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted"))


def held_out_split(games: DataFrame, modulus: int = 5) -> tuple[DataFrame, DataFrame]:
    """Deterministic split: games with game_id % modulus == 0 are held out for testing."""
    test = F.pmod(F.col("game_id"), F.lit(modulus)) == 0
    return games.where(~test), games.where(test)


# --- search-interest forecast -------------------------------------------------------------

FORECAST_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("geo", T.StringType()),
    T.StructField("period", T.DateType()), T.StructField("horizon", T.IntegerType()),
    T.StructField("forecast", T.DoubleType()), T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()), T.StructField("history_months", T.IntegerType()),
])


PRIOR_SPREAD = 10.0  # interest runs from 0 to 100


def _fit_seasonal_trend(horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period")
        periods = pd.to_datetime(pdf["period"])
        t = (periods.dt.year * 12 + periods.dt.month - 1).to_numpy(dtype=float)
        y = pdf["avg_interest"].to_numpy(dtype=float)
        t0 = t.min()

        def design(tt: np.ndarray) -> np.ndarray:
            month = (tt.astype(int) % 12)
            seasonal = np.eye(12)[month]
            return np.column_stack([seasonal, (tt - t0) / 12.0])

        x = design(t)
        # The month levels are pulled towards the series' mean and the trend towards none,
        # by as much as one and twelve observations, so that any history gives a forecast.
        middle, pull = y.mean(), np.diag([1.0] * 12 + [12.0])
        solve = np.linalg.solve(x.T @ x + pull, x.T)
        coef = solve @ (y - middle)
        free = len(y) - np.trace(x @ solve)
        # One more observation that is PRIOR_SPREAD off keeps short series' intervals open.
        sigma = float(np.sqrt((((y - middle - x @ coef) ** 2).sum() + PRIOR_SPREAD ** 2) / (free + 1)))
        last = t.max()
        future = last + np.arange(1, horizon + 1)
        pred = middle + design(future) @ coef
        years, months = (future // 12).astype(int), (future % 12).astype(int) + 1
        return pd.DataFrame({
            "term": pdf["term"].iloc[0], "geo": pdf["geo"].iloc[0],
            "period": [pd.Timestamp(year=int(a), month=int(b), day=1).date() for a, b in zip(years, months)],
            "horizon": np.arange(1, horizon + 1, dtype="int32"),
            "forecast": pred, "lower": pred - 1.96 * sigma, "upper": pred + 1.96 * sigma,
            "history_months": np.int32(len(y)),
        })
    return fit


def interest_forecast(trends: DataFrame, horizon: int = 12, term: str = LEAGUE_TERM) -> DataFrame:
    """Next `horizon` months of mean interest for each series of `term` (one per region), whatever its length.

    Per series: monthly means (repeated exports averaged), then penalised least
    squares on twelve month-of-year levels plus a linear trend; lower and upper
    are the forecast +/- 1.96 residual standard deviations.
    """
    return trends.where(F.col("term") == term) \
        .groupBy("term", "geo", "period").agg(F.avg("interest").alias("avg_interest")) \
        .groupBy("term", "geo").applyInPandas(_fit_seasonal_trend(horizon), FORECAST_SCHEMA)


# --- team clusters ---------------------------------------------------------------------------

def team_month_profiles(games: DataFrame) -> DataFrame:
    """Per home team: 12 values, each month's mean attendance over the team's overall mean (0 without games)."""
    homes = games.where(F.col("home_team").isNotNull())
    overall = homes.groupBy("home_team").agg(F.avg("attendance").alias("_mean"), F.count(F.lit(1)).alias("games"))
    monthly = (homes.withColumn("_m", F.month("game_date")).groupBy("home_team")
               .pivot("_m", list(range(1, 13))).agg(F.avg("attendance")))
    prof = monthly.join(overall, "home_team")
    ratio = [F.coalesce(F.when(F.col("_mean") != 0, F.col(str(m)) / F.col("_mean")), F.lit(0.0)).alias(f"m{m}")
             for m in range(1, 13)]
    return prof.select("home_team", "games", *ratio)


def team_clusters(games: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """k-means on month-of-year attendance profiles: home_team, games, cluster, distance to its centre."""
    prof = team_month_profiles(games)
    feats = VectorAssembler(inputCols=[f"m{m}" for m in range(1, 13)], outputCol="features").transform(prof)
    feats = reliable_checkpoint(feats)  # one row per team, read by every k-means pass
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    centres = model.clusterCenters()
    scored = model.transform(feats).withColumn("_v", vector_to_array("features"))
    centre_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    own = F.element_at(centre_arr, F.col("cluster") + 1)
    dist = F.sqrt(F.aggregate(F.zip_with("_v", own, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))
    return scored.select("home_team", "games", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))


# --- what goes along with attendance ---------------------------------------------------------

NOTHING_LEFT = 1e-9  # a remainder this small, relative to what it is left of, is rounding


def _remainder(values: np.ndarray, terms: np.ndarray) -> np.ndarray | None:
    """What a least-squares fit on `terms` leaves of `values`; None if that is nothing."""
    spread = np.linalg.norm(terms, axis=0)
    left, sizes, _ = np.linalg.svd(terms[:, spread > 0] / spread[spread > 0], full_matrices=False)
    basis = left[:, sizes > NOTHING_LEFT * sizes.max(initial=0)]
    for _ in range(2):  # once more, to remove what rounding left
        rest = values - basis @ (basis.T @ values)
        values, size = rest, np.linalg.norm(values)
        if np.linalg.norm(rest) <= NOTHING_LEFT * size:
            return None
    return rest


def driver_effects(months: np.ndarray, attendance: np.ndarray, signals: dict[str, np.ndarray]) -> list[tuple]:
    """(signal, months, coefficient, partial correlation) of every signal; `months` counts calendar months.

    Attendance is fitted by least squares on all signals, a level for each month of the
    year and a straight line in time. A signal's coefficient follows from what all other
    terms leave of it and of attendance. Both values are None if nothing is left of the
    signal, since then other coefficients fit as well.
    """
    season = (months[:, None] % 12 == np.arange(12)).astype(float)
    base = [season, (months - months.mean())[:, None] if len(months) else months[:, None]]
    found = []
    for name, signal in signals.items():
        others = np.hstack([*base, *[(x - x.mean())[:, None] for n, x in signals.items() if n != name and len(x)]])
        own = _remainder(signal, others) if len(months) else None
        rest = _remainder(attendance, others) if own is not None else None
        coefficient = None if own is None else 0.0 if rest is None else float(own @ rest / (own @ own))
        partial = None if rest is None else float(np.clip(own @ rest / (np.linalg.norm(own) * np.linalg.norm(rest)), -1, 1))
        found.append((name, len(months), coefficient, partial))
    return found


def attendance_drivers(search: DataFrame, media: DataFrame) -> DataFrame:
    """How far search interest and media coverage each go along with attendance, season, growth and the other one aside.

    Takes the two monthly overlays and uses the months in which all three series have a
    value: one row per calendar month, so the fit needs no cluster.
    """
    both = search.join(media.select("month", "total_mentions"), "month").dropna()
    rows = both.select((F.year("month") * 12 + F.month("month") - 1).cast("double"), "avg_attendance", "avg_interest",
                       F.col("total_mentions").cast("double")).orderBy("month").collect()
    months, attendance, interest, mentions = np.array(rows, float).reshape(-1, 4).T
    return search.sparkSession.createDataFrame(driver_effects(months, attendance, {"search": interest, "media": mentions}),
                                               "signal string, months long, coefficient double, partial_correlation double")


# --- sampling ----------------------------------------------------------------------------------

def sampled_key_metrics(selected: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Headline numbers estimated from a Bernoulli sample of the games.

    est_total_games scales the sample count by 1 / fraction; the mean comes
    with its standard error and a 95% interval; max and min are the sample's
    (lower and upper bounds of the true extremes).
    """
    s = selected.sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = s.agg(F.count(F.lit(1)).alias("sample_games"), F.avg("attendance").alias("est_avg_attendance"),
                F.stddev_samp("attendance").alias("_sd"),
                F.max("attendance").alias("sample_max_attendance"), F.min("attendance").alias("sample_min_attendance"))
    se = F.col("_sd") / F.sqrt(F.col("sample_games"))
    return agg.select(
        F.lit(fraction).alias("sample_fraction"), "sample_games",
        (F.col("sample_games") / F.lit(fraction)).alias("est_total_games"),
        "est_avg_attendance", se.alias("avg_std_error"),
        (F.col("est_avg_attendance") - 1.96 * se).alias("avg_ci_low"),
        (F.col("est_avg_attendance") + 1.96 * se).alias("avg_ci_high"),
        "sample_max_attendance", "sample_min_attendance")
