"""Structured Streaming jobs over the delivery and article feeds.

Each job reads a folder (or a single file) of feed files as a file stream,
processes micro-batches, and keeps its progress in a checkpoint folder, so a
restarted job resumes where it stopped and every row is applied exactly once:

- `ingest_games`: append clean rows to the clean table and rejects, with
  their reason, to a quarantine table. Batch n writes folder batch=n of each
  table with overwrite, so a replayed batch replaces its own output.
- `current_games`, `current_articles`: add each batch to a keyed current table
  (latest delivery wins; see CurrentTable). A replayed batch changes nothing.
- `monthly_attendance`, `monthly_mentions`: running aggregates in Spark's
  state store (no watermark, so late deliveries still update their month);
  each batch appends the groups it changed. Read them with `read_running`.

`trigger_once=True` processes what is available and stops (a catch-up run);
otherwise the query keeps running and the caller owns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from turnstile.operators import cleaning
from turnstile.plans.feed_jobs import articles_table, games_table
from turnstile.sources import feeds as src


def stream_path(path: str) -> str:
    """A glob that matches exactly `path`.

    The file stream source wants a folder or a glob; a one-character class on
    the last character makes a single-file table readable as a stream, and a
    folder still matches itself.
    """
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_path(path))


def _raw_games(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    stream = read_stream(spark, path, src.GAMES_RAW_SCHEMA, max_files_per_trigger=max_files)
    return stream.select(*[F.col(f.name).cast(f.dataType) for f in src.GAMES_RAW_SCHEMA.fields])


def _raw_media(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    stream = read_stream(spark, path, src.MEDIA_RAW_SCHEMA, max_files_per_trigger=max_files)
    return stream.select(*[F.col(f.name).cast(f.dataType) for f in src.MEDIA_RAW_SCHEMA.fields])


def _start(stream: DataFrame, checkpoint: str, handler, output_mode: str = "append",
           trigger_once: bool = True) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def ingest_games(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Clean the game feed continuously: clean rows to out_root/clean, rejects to out_root/quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            cleaning.load_games(batch).write.mode("overwrite").parquet(f"{out_root}/clean/batch={batch_id}")
            cleaning.quarantine_games(batch).write.mode("overwrite").parquet(
                f"{out_root}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    # Written up front, so that readers find both tables before the first file arrives.
    nothing = spark.createDataFrame([], src.GAMES_RAW_SCHEMA)
    cleaning.load_games(nothing).write.mode("ignore").parquet(f"{out_root}/clean/batch=-1")
    cleaning.quarantine_games(nothing).write.mode("ignore").parquet(f"{out_root}/quarantine/batch=-1")
    return _start(_raw_games(spark, source, max_files_per_trigger), checkpoint, handle, trigger_once=trigger_once)


def read_ingested(spark: SparkSession, out_root: str, table: str = "clean") -> DataFrame:
    """The clean (or quarantine) table written by `ingest_games`, without the batch column."""
    df = spark.read.parquet(f"{out_root}/{table}")
    cols = cleaning.GAME_COLUMNS if table == "clean" else (*cleaning.RAW_GAME_COLUMNS, "reason")
    return df.select(*cols)


def current_games(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Keep the current games table at `table_root` up to date from the delivery stream."""
    table = games_table(spark, table_root)
    return _start(_raw_games(spark, source, max_files_per_trigger), checkpoint,
                  lambda batch, batch_id: table.merge(batch), trigger_once=trigger_once)


def current_articles(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Keep the current articles table at `table_root` up to date from the article stream."""
    table = articles_table(spark, table_root)
    return _start(_raw_media(spark, source, max_files_per_trigger), checkpoint,
                  lambda batch, batch_id: table.merge(batch), trigger_once=trigger_once)


def _keep_running(totals: DataFrame, table_path: str, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    # Written up front, so that readers find a table before the first batch is done.
    totals.sparkSession.createDataFrame([], totals.schema).write.mode("ignore").parquet(table_path)
    return _start(totals, checkpoint, lambda batch, batch_id: batch.write.mode("append").parquet(table_path),
                  "update", trigger_once)


def read_running(spark: SparkSession, table_path: str, keys: list[str], count: str) -> DataFrame:
    """The newest totals of every group in a table that a running aggregate appends to.

    `count` only grows, so a group's newest row is the one where it is highest,
    and rows that a repeated batch appends again change nothing.
    """
    rows = spark.read.parquet(table_path)
    totals = F.struct(*[c for c in rows.columns if c not in keys])
    return rows.groupBy(*keys).agg(F.max_by(totals, count).alias("_newest")).select(*keys, "_newest.*")


def monthly_attendance(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Running game count and mean attendance per month; each batch adds the months it changed to `table_path`."""
    clean = cleaning.load_games(_raw_games(spark, source, max_files_per_trigger))
    agg = clean.groupBy("month").agg(F.count(F.lit(1)).alias("games"), F.avg("attendance").alias("avg_attendance"))
    return _keep_running(agg, table_path, checkpoint, trigger_once)


def monthly_mentions(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Running article count per (publication month, outlet); each batch adds the counts it changed to `table_path`."""
    clean = cleaning.load_media(_raw_media(spark, source, max_files_per_trigger))
    agg = clean.groupBy("month", "media_name").agg(F.count(F.lit(1)).alias("mentions"))
    return _keep_running(agg, table_path, checkpoint, trigger_once)
