"""News-coverage analyses over clean articles: outlets, daily and monthly counts, team mentions.

Counting is partial aggregation throughout. Which teams a headline names is a
substring search, done as a hash join on short substrings so that its cost
grows with the text, not with texts x teams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.parsing import strip
from turnstile.operators.ranking import global_rank
from turnstile.session import work_folder


def outlet_ranking(media: DataFrame) -> DataFrame:
    """Outlets by article count with first and last publication time; ties by name."""
    stats = media.where(F.col("media_name").isNotNull()).groupBy("media_name").agg(
        F.count(F.lit(1)).alias("articles"),
        F.min("published_at").alias("first_published"), F.max("published_at").alias("last_published"))
    return global_rank(stats, [F.desc("articles"), F.asc("media_name")], "outlet_rank")


def outlet_monthly_top(media: DataFrame) -> DataFrame:
    """Per month: all articles, the outlet with most of them (ties to the smallest name) and its share."""
    per_outlet = media.groupBy("month", "media_name").agg(F.count(F.lit(1)).alias("_n"))
    # Smallest (-count, name) is the largest count, ties broken by name; NULL outlets never win.
    best = F.min(F.when(F.col("media_name").isNotNull(),
                        F.struct((-F.col("_n")).alias("neg"), F.col("media_name").alias("name"))))
    top = per_outlet.groupBy("month").agg(F.sum("_n").alias("total_articles"), best.alias("_best"))
    top_articles = F.coalesce(-F.col("_best.neg"), F.lit(0)).cast("long")
    return top.select(
        "month", "total_articles", F.col("_best.name").alias("top_outlet"), top_articles.alias("top_articles"),
        F.when(F.col("_best").isNotNull(), top_articles / F.col("total_articles")).alias("top_share"))


def daily_article_counts(media: DataFrame) -> DataFrame:
    return media.groupBy(F.col("published_at").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("articles"), F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("media_name").alias("outlets"))


def monthly_mentions(media: DataFrame) -> DataFrame:
    return media.groupBy("month").agg(F.count(F.lit(1)).alias("total_mentions"),
                                      F.count_distinct("media_name").alias("outlets"))


def approx_distinct_articles_per_outlet(media: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct article ids per outlet from a HyperLogLog++ sketch (relative error about `rsd`)."""
    stats = media.where(F.col("media_name").isNotNull()).groupBy("media_name").agg(
        F.count(F.lit(1)).alias("articles"), F.approx_count_distinct("id", rsd).alias("_d"))
    return stats.select("media_name", "articles", F.least("_d", "articles").alias("approx_distinct_ids"))


def headline_key(title):
    """A headline for distinct counting: surrounding white space removed, lower-cased."""
    return F.lower(strip(title))


def approx_distinct_titles_per_month(media: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = media.where(F.col("title").isNotNull())
    return rows.groupBy("month").agg(F.count(F.lit(1)).alias("articles"),
                                     F.approx_count_distinct(headline_key(F.col("title")), rsd).alias("approx_titles"))


def approx_top_outlets(media: DataFrame, k: int = 10) -> DataFrame:
    """The k outlets with most articles.

    Counts per outlet are exact (partial aggregation keeps them cheap), which
    is within any stated error; the top k is taken per partition and merged.
    """
    counts = media.where(F.col("media_name").isNotNull()).groupBy("media_name").agg(
        F.count(F.lit(1)).alias("approx_articles"))
    top = counts.orderBy(F.desc("approx_articles"), F.asc("media_name")).limit(k)
    # k rows at most: numbering them in one task is bounded.
    w = F.row_number().over(Window.orderBy(F.desc("approx_articles"), F.asc("media_name")))
    return top.select(w.cast("int").alias("rank"), "media_name", "approx_articles")


# --- team mentions in headlines ---------------------------------------------------------

def headline_team_matches(media: DataFrame, teams: DataFrame, when: str = "month") -> DataFrame:
    """(team, `when`, mentions): how many headlines of each month, or other column `when`, name each team.

    A headline names a team when the lower-cased team name occurs in the
    lower-cased headline; accents and inner spaces must match. Many articles share
    a headline, so articles are counted per headline first, and every distinct
    headline is searched once. Every name is looked up by its first characters, as
    many as the shortest name has, among the headline's substrings of that length,
    and then compared in full. An empty name occurs in every headline.

    The distinct names and the counted headlines are written out first: Spark then
    knows their sizes, and joins the names by broadcast only if they are few.
    """
    spark = media.sparkSession
    folder = work_folder(spark, "headlines")
    names = teams.select(F.col("team").cast("string").alias("team")).where(F.col("team").isNotNull()).distinct()
    names.withColumn("_name", F.lower("team")).write.parquet(f"{folder}/names")
    names = spark.read.schema("team string, _name string").parquet(f"{folder}/names")
    counted = media.where(F.col("title").isNotNull()).groupBy(F.lower("title").alias("_title"), when).agg(F.count(F.lit(1)).alias("mentions"))
    counted.write.parquet(f"{folder}/counted")
    counted = spark.read.schema(counted.schema).parquet(f"{folder}/counted")
    width = names.where("_name != ''").agg(F.min(F.char_length("_name"))).first()[0] or 1
    title = F.col("_title")
    parts = F.regexp_extract_all(title, F.lit(f"(?s)(?=(.{{{width}}}))"), F.lit(1))  # one from every place in the headline
    looked_at = counted.select("_title").distinct().select(
        "_title", F.explode(F.array_union(F.array(F.lit("")), parts)).alias("_part"))
    naming = looked_at.join(names, (F.col("_part") == F.substring("_name", 1, width)) & title.contains(F.col("_name"))) \
        .select("_title", "team")
    return counted.join(naming, "_title").groupBy("team", when).agg(F.sum("mentions").alias("mentions"))


def team_coverage_vs_attendance(games: DataFrame, matches: DataFrame) -> DataFrame:
    """Per team and year: home games and mean home attendance beside headlines naming the team."""
    homes = games.where(F.col("home_team").isNotNull())
    game_side = homes.groupBy(F.col("home_team").alias("team"), "year").agg(
        F.count(F.lit(1)).alias("home_games"), F.avg("attendance").alias("avg_attendance"))
    media_side = matches.groupBy("team", F.year("month").alias("year")).agg(F.sum("mentions").alias("mentions"))
    out = game_side.join(media_side, ["team", "year"], "full")
    return out.select("team", "year", F.coalesce("home_games", F.lit(0)).cast("long").alias("home_games"),
                      "avg_attendance", F.coalesce("mentions", F.lit(0)).cast("long").alias("mentions"))


def team_coverage_share(games: DataFrame, matches: DataFrame) -> DataFrame:
    """Each team's share of its month's headline mentions beside its attendance rank among that month's home teams.

    A headline naming two teams counts for each. Teams with home games but no
    mention have 0 mentions; teams that are only mentioned have no rank.
    """
    homes = games.where(F.col("home_team").isNotNull()).groupBy(F.col("home_team").alias("team"), "month") \
        .agg(F.avg("attendance").alias("_mean"))
    # Both windows run over one row per team and month.
    place = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("_mean"), "team"))
    both = homes.select("team", "month", place.alias("attendance_rank")).join(matches, ["team", "month"], "full") \
        .withColumn("mentions", F.coalesce("mentions", F.lit(0)).cast("long"))
    total = F.sum("mentions").over(Window.partitionBy("month"))
    return both.withColumn("month_mentions", total).select(
        "team", "month", "mentions", "month_mentions",
        F.when(F.col("month_mentions") > 0, F.col("mentions") / F.col("month_mentions")).alias("share"), "attendance_rank")


def pregame_coverage(games: DataFrame, articles: DataFrame, days: int = 7) -> DataFrame:
    """Every game with a home team, its attendance, and the headlines that named that team in the `days` days before.

    `articles` holds each article once. Mentions are counted per team and day, and each
    day's count goes to the game days it comes before, so no article meets a game.

    The games are needed twice, for the names to look for and for the result. They are
    written out, so that finding each game's latest delivery is done once.
    """
    folder = work_folder(games.sparkSession, "pregame_coverage")
    games = games.where(F.col("home_team").isNotNull()).select("game_id", "game_date", "home_team", "attendance")
    games.write.parquet(f"{folder}/games")
    games = games.sparkSession.read.schema(games.schema).parquet(f"{folder}/games")
    dated = articles.select("title", F.col("published_at").cast("date").alias("day"))
    daily = headline_team_matches(dated, games.select(F.col("home_team").alias("team")), "day")
    ahead = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("game_date")
    week = daily.select(F.col("team").alias("home_team"), ahead, "mentions").groupBy("home_team", "game_date").agg(F.sum("mentions").alias("mentions"))
    return games.join(week, ["home_team", "game_date"], "left").select(
        "game_id", "game_date", "home_team", "attendance", F.coalesce("mentions", F.lit(0)).cast("long").alias("mentions"))


# --- stories and outlets ------------------------------------------------------------------

def story_headline(title: Column) -> Column:
    """A headline as its copies share it: lower case, single spaces, without a closing '(updated)'."""
    spaced = F.btrim(F.regexp_replace(F.lower(title), r"(?U)\s+", " "))
    return F.regexp_replace(spaced, r" ?\(updated\)$", "")


def syndicated_stories(articles: DataFrame, gap_hours: int = 48) -> DataFrame:
    """Stories that at least two outlets ran under one headline: how far each spread, and who ran it first.

    A headline's articles belong to one story until none appears for more than
    `gap_hours` (24 at least). Articles of one day can't be further apart, so they are
    counted per day and outlet first: what is left of a headline is one row per day and
    outlet that ran it, however many articles it has. Those rows are brought together by
    headline once, and everything after that happens where they are.
    """
    if gap_hours < 24:
        raise ValueError("a story lasts a day at least")
    ran = articles.select(story_headline(F.col("title")).alias("headline"), "published_at", F.col("published_at").cast("date").alias("_day"),
                          "media_name", "id").where("headline != ''")
    daily = ran.groupBy("headline", "_day", "media_name").agg(
        F.min(F.struct("published_at", "id")).alias("_by"), F.max("published_at").alias("_last"), F.count(F.lit(1)).alias("_n"))
    daily = daily.select("headline", "media_name", F.col("_by.published_at").alias("_first"), "_last", "_n", F.col("_by.id").alias("_id"))
    in_order = Window.partitionBy("headline").orderBy("_first")
    heard = F.max("_last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))  # a row's last article may be later than the next row's
    silence = F.timestamp_diff("MICROSECOND", heard, F.col("_first"))
    opens = daily.withColumn("_opens", F.coalesce(silence > gap_hours * 3_600_000_000, F.lit(True)).cast("int"))
    first = F.min(F.when(F.col("media_name").isNotNull(), F.struct("_first", "_id", "media_name")))
    spread = opens.withColumn("_story", F.sum("_opens").over(in_order)).groupBy("headline", "_story").agg(
        F.min("_first").alias("first_published"), F.max("_last").alias("last_published"), F.sum("_n").alias("articles"),
        F.count_distinct(F.lower(strip(F.col("media_name")))).alias("outlets"), first["media_name"].alias("first_outlet"))
    return spread.where("outlets >= 2").drop("_story")


def outlet_share_trend(media: DataFrame) -> DataFrame:
    """Each outlet's share of all clean articles per publication year (NULL outlets count in the total).

    Shows whether coverage concentrates in a few outlets or spreads out over time.
    """
    per_outlet = media.groupBy(F.year("published_at").alias("year"), "media_name").agg(
        F.count(F.lit(1)).alias("articles"))
    per_year = per_outlet.groupBy("year").agg(F.sum("articles").alias("year_articles"))
    out = per_outlet.where(F.col("media_name").isNotNull()).join(per_year, "year")
    return out.select("year", "media_name", "articles", "year_articles",
                      (F.col("articles") / F.col("year_articles")).alias("share"))
