"""Every dashboard result for one selection, with the dashboard's hiding rules.

`build_dashboard` returns named DataFrames: headline numbers, the attendance
trend at the chosen grain, team / weekday / month breakdowns, both monthly
overlays and the three detail tables. As on the dashboard, an empty selection
hides every result, and an overlay whose signal is empty after the year and
season filters is hidden.

`dashboard_summary` flattens the aggregated results into one long table and
writes the detail tables, which are as large as the feeds, in full beside it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import metrics as m
from turnstile.operators import overlay as ov
from turnstile.operators import selection as sl


@dataclass
class Dashboard:
    results: dict[str, DataFrame] = field(default_factory=dict)
    notices: list[str] = field(default_factory=list)


def build_dashboard(spark: SparkSession, games: DataFrame, media: DataFrame, trends: DataFrame,
                    sel: sl.Selection = sl.STANDARD_SELECTION, grain: str = "yearly", term: str = ov.LEAGUE_TERM) -> Dashboard:
    """All results for `sel` from clean games, articles and search rows."""
    selected = sl.selected(games, sel)
    out = Dashboard()
    if selected.isEmpty():
        out.notices.append("no games match the selection")
        return out
    bounds = sl.year_bounds(games, sel)
    r = out.results
    r["key_metrics"] = m.key_metrics(selected)
    r["trend"] = m.attendance_trend(selected, grain)
    r["home_team_ranking"] = m.home_team_ranking(selected)
    r["weekday_profile"] = m.weekday_profile(spark, selected)
    r["month_profile"] = m.month_profile(sl.scoped(games, sel))
    if ov.monthly_interest(trends, sel, bounds, term).isEmpty():
        out.notices.append("no search interest in the selected years")
    else:
        r["search_overlay"] = ov.search_overlay(games, trends, sel, term)
    if ov.monthly_article_counts(media, sel, bounds).isEmpty():
        out.notices.append("no articles in the selected years")
    else:
        r["media_overlay"] = ov.media_overlay(games, media, sel)
    r["game_detail"] = m.game_detail(selected)
    r["media_detail"] = media.select("id", "published_at", "title", "media_name", "url")
    r["trends_detail"] = trends
    return out


DETAIL_RESULTS = ("game_detail", "media_detail", "trends_detail")

# The column that names each row of an aggregated result (None: a single unnamed row;
# results not listed are named by their first column).
ITEM_COLUMNS = {
    "key_metrics": None, "home_team_ranking": "home_team", "weekday_profile": "day_of_week",
    "month_profile": "month_name", "search_overlay": "month", "media_overlay": "month",
}


SUMMARY_SCHEMA = "result string, item string, measure string, value double, text string"


def dashboard_summary(spark: SparkSession, dash: Dashboard, folder: str) -> DataFrame:
    """All results in long form: result, item, measure, and a number (value) or a label (text).

    Every detail table is written to a folder of its name below `folder`; it has
    one row here, with its number of rows and, as text, its location.
    """
    out = spark.createDataFrame([], SUMMARY_SCHEMA)
    for name, df in dash.results.items():
        if name in DETAIL_RESULTS:
            location = f"{folder}/{name}"
            df.write.parquet(location)
            long = spark.read.schema(df.schema).parquet(location).agg(F.count(F.lit(1)).cast("double").alias("value")).select(
                F.lit(None).cast("string").alias("item"), F.lit("rows").alias("measure"), "value", F.lit(location).alias("text"))
        else:
            item_col = ITEM_COLUMNS.get(name, df.columns[0])
            item = F.lit(None).cast("string") if item_col is None else F.col(item_col).cast("string")
            measures = [F.struct(F.lit(c).alias("measure"), F.when(F.lit(t != "string"), F.col(c).try_cast("double")).alias("value"),
                                 F.when(F.lit(t == "string"), F.col(c).cast("string")).alias("text"))
                        for c, t in df.dtypes if c != item_col]
            long = df.select(item.alias("item"), F.inline(F.array(*measures)))
        out = out.unionByName(long.withColumn("result", F.lit(name)))
    return out
