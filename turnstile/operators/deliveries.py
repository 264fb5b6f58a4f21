"""Delivery history: latest version per key, repeats, corrections and late arrivals.

Feeds redeliver records: identical copies, and corrections that carry a
later delivery time. "Latest per key" is an aggregate (max_by over the
delivery time), not a window: Spark combines it map-side, so a key with a
third of all rows still leaves each task with one partial row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.operators import cleaning
from turnstile.operators.ranking import large_groups, previous_within_groups


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per `key`: the row with the greatest `order_col`.

    Rows equal in key and order column must be identical (true of both
    feeds), so the pick is deterministic. NULL order values never win over a
    non-NULL one. The row is picked without `key` and `order_col`, which the groups
    have anyway; `order_col` moves a second time only if it is used later.
    """
    packed = F.struct(*[c for c in df.columns if c not in (key, order_col)])
    latest = df.groupBy(key).agg(F.max_by(packed, F.col(order_col)).alias("_row"), F.max(order_col).alias(order_col))
    return latest.select(key, "_row.*", order_col).select(*df.columns)


def earliest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per `key`: the row with the smallest `order_col` (an aggregate, like `latest_per_key`)."""
    cols = list(df.columns)
    packed = F.struct(*[F.col(c) for c in cols])
    first = df.groupBy(key).agg(F.min_by(packed, F.col(order_col)).alias("_row"))
    return first.select(*[F.col("_row")[c].alias(c) for c in cols])


def first_delivered_games(raw_games: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """One clean row per game from its first delivery; absent when that delivery fails cleaning."""
    return cleaning.load_games(earliest_per_key(raw_games.drop(*without), "game_id", "ingested_at"))


def delivery_impact(first: DataFrame, current: DataFrame) -> DataFrame:
    """Per game month: games and mean attendance as first delivered beside the current view, and the change."""
    a = first.groupBy("month").agg(F.count(F.lit(1)).alias("first_games"), F.avg("attendance").alias("first_avg"))
    b = current.groupBy("month").agg(F.count(F.lit(1)).alias("current_games"),
                                     F.avg("attendance").alias("current_avg"))
    out = a.join(b, "month", "full")
    return out.select("month", F.coalesce("first_games", F.lit(0)).alias("first_games"), "first_avg",
                      F.coalesce("current_games", F.lit(0)).alias("current_games"), "current_avg",
                      (F.col("current_avg") - F.col("first_avg")).alias("change"))


def current_games(raw_games: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """One clean row per game from its latest delivery; a game whose latest delivery fails cleaning is absent.

    Picking the latest delivery moves whole rows, so name in `without` the
    columns of cleaning.GAME_DETAILS that are not needed: they are never read.
    """
    return cleaning.load_games(latest_per_key(raw_games.drop(*without), "game_id", "ingested_at"))


def current_articles(raw_media: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """One clean row per article id from its latest fetch; absent if that fetch has no usable time.

    As with `current_games`, columns of cleaning.ARTICLE_DETAILS named in `without` are never read.
    Times are parsed before the pick, since they are smaller than their texts.
    """
    return cleaning.load_media(latest_per_key(cleaning.parse_media(raw_media.drop(*without)), "id", "fetched_at"))


def duplicate_deliveries_report(raw_games: DataFrame) -> DataFrame:
    """Game ids delivered more than once: deliveries, distinct versions and attendance texts."""
    return (raw_games.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("ingested_at").alias("distinct_versions"),
        F.count_distinct("attendance").alias("distinct_attendance"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    ).where(F.col("deliveries") >= 2))


def duplicate_articles_report(raw_media: DataFrame) -> DataFrame:
    """Article ids seen more than once: copies, distinct titles and fetch times."""
    return (raw_media.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("title").alias("distinct_titles"),
        F.count_distinct("fetched_at").alias("distinct_fetches"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    ).where(F.col("copies") >= 2))


def corrections_audit(clean_games: DataFrame) -> DataFrame:
    """Games whose attendance differs between the first and the latest clean delivery."""
    return (clean_games.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by("attendance", "ingested_at").alias("first_attendance"),
        F.max_by("attendance", "ingested_at").alias("latest_attendance"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("latest_ingested"),
    ).where(F.col("first_attendance") != F.col("latest_attendance"))
        .select("game_id", "deliveries", "first_attendance", "latest_attendance",
                (F.col("latest_attendance") - F.col("first_attendance")).alias("change"),
                "first_ingested", "latest_ingested"))


def days_between(start: Column, end: Column) -> Column:
    """Whole days from `start` to `end` (wall-clock timestamps), rounded down."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def late_game_deliveries(clean_games: DataFrame, days: int = 30) -> DataFrame:
    """Clean deliveries that arrived more than `days` days after the game day's midnight."""
    start = F.col("game_date").cast("timestamp_ntz")
    return (clean_games.where(F.col("ingested_at") > start + F.make_dt_interval(F.lit(days)))
            .select("game_id", "game_date", "ingested_at",
                    days_between(start, F.col("ingested_at")).alias("delay_days")))


def late_articles(clean_media: DataFrame, days: int = 30) -> DataFrame:
    """Clean articles fetched more than `days` days after publication (wall-clock times)."""
    return (clean_media.where(F.col("fetched_at") > F.col("published_at") + F.make_dt_interval(F.lit(days)))
            .select("id", "media_name", "published_at", "fetched_at",
                    days_between(F.col("published_at"), F.col("fetched_at")).alias("delay_days")))


def game_history(raw_games: DataFrame) -> DataFrame:
    """Every version of each game with the time span it held.

    A game's state changes with each delivery that says something else; one that
    fails cleaning makes the game absent. Deliveries that change nothing extend the
    version before. One row per version: valid_from is the time of its first delivery,
    valid_to that of the next change, NULL while it holds. Neither the order in which
    deliveries arrive nor copies matter. Deliveries without a game id are left out.

    Deliveries are brought together by game once, and all steps happen there. Only the
    deliveries of `large_groups` are spread over many tasks at every step.
    """
    # The other columns of a clean game follow from its date.
    state = F.when(F.col("usable"), F.struct("game_date", *cleaning.GAME_DETAILS, "attendance")).alias("state")
    large = large_groups(raw_games, "game_id")
    in_large = F.col("game_id").isin(large)

    def deliveries(raw: DataFrame) -> DataFrame:
        return cleaning.mark_games(raw).select("game_id", "ingested_at", state)

    spans = _spans(deliveries(raw_games.where(~in_large)).repartition("game_id"), spread=False)
    if large:
        spans = spans.unionByName(_spans(deliveries(raw_games.where(in_large)), spread=True))
    versions = spans.where(F.col("state").isNotNull()).select("game_id", "state.*", "ingested_at", "valid_to")
    return versions.select(*cleaning.clean_game_columns(F.col("game_date"), F.col("attendance")), "valid_to") \
        .withColumnRenamed("ingested_at", "valid_from")


def _spans(deliveries: DataFrame, spread: bool) -> DataFrame:
    """The deliveries (game_id, ingested_at, state) that change a game's state, each with the time of the next change (valid_to)."""
    at = F.col("ingested_at")
    seen = previous_within_groups(deliveries.dropDuplicates(["game_id", "ingested_at"]), ["game_id"], [at], ["state"], spread=spread)
    changes = seen.where(F.col("previous").isNull() | ~F.col("state").eqNullSafe(F.col("previous.state"))).drop("previous")
    followed = previous_within_groups(changes, ["game_id"], [at], ["ingested_at"], "next", following=True, spread=spread)
    return followed.select("game_id", "ingested_at", "state", F.col("next.ingested_at").alias("valid_to"))
