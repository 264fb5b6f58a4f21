"""A join for tables in which a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT_SHARE = 1000


def join_frequent(rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner", parts: int = 64) -> DataFrame:
    """Join `rows` with a `table` that has each `key` once.

    A key with more than a thousandth of all rows is frequent, so there are fewer
    than a thousand of these. Their rows are dealt over `parts` groups by the hash
    of `spread_by`, and the table's row is copied to each. Rows without a key are
    dealt likewise; they match nothing. `rows` is read twice: pass a checkpoint
    or a written table.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    frequent = [r[0] for r in counts.where(F.col("n") * FREQUENT_SHARE > rows.count()).select(key).collect()]
    spread = F.coalesce(F.col(key).isin(frequent), F.lit(True)) if frequent else F.col(key).isNull()
    dealt = rows.withColumn("_part", F.when(spread, F.pmod(F.xxhash64(spread_by), F.lit(parts))).otherwise(F.lit(0).cast("long")))
    every = F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))
    copies = table.withColumn("_part", F.explode(F.when(spread, every).otherwise(F.array(F.lit(0).cast("long")))))
    return dealt.join(copies, [key, "_part"], how).drop("_part")
