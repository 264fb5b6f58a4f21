"""A keyed table kept current by adding batches of deliveries, latest delivery winning.

The table is one Parquet folder of raw deliveries that merges append to. "Latest
per key" is an aggregate that is commutative and idempotent, so the current table
does not depend on how deliveries are split into batches or in what order these
arrive, and adding a batch again, as a repeated streaming batch does, changes
nothing. Keeping the raw delivery (not only clean rows) means a key whose newest
delivery fails cleaning disappears from the table, with no fallback to an older one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.operators.deliveries import latest_per_key


@dataclass
class CurrentTable:
    spark: SparkSession
    root: str
    key: str
    order_col: str
    raw_schema: T.StructType
    clean: Callable[[DataFrame], DataFrame]

    def merge(self, batch_raw: DataFrame) -> None:
        """Add a batch of raw deliveries; the cost grows with the batch, not with the table."""
        batch = batch_raw.select(*[F.col(f.name).cast(f.dataType) for f in self.raw_schema.fields])
        latest_per_key(batch, self.key, self.order_col).write.mode("append").parquet(self.root)

    def latest(self) -> DataFrame:
        """The latest raw delivery of every key; empty before the first merge."""
        try:
            deliveries = self.spark.read.schema(self.raw_schema).parquet(self.root)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.raw_schema)
        return latest_per_key(deliveries, self.key, self.order_col)

    def current(self) -> DataFrame:
        """The current table: every key's latest delivery, cleaned."""
        return self.clean(self.latest())

    def condensed(self, root: str) -> CurrentTable:
        """A copy at the new folder `root` without outdated deliveries, for a table that has seen many corrections."""
        self.latest().write.parquet(root)
        return replace(self, root=root)
