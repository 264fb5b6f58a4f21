"""Numbering and running totals without single-task windows.

`row_number()` over an unpartitioned window moves every row into one task,
and a window partitioned by a hot key moves a third of the table into one.
Here the table is range-partitioned by the sort key and sorted within each
partition (a distributed sort that splits hot keys); each row takes an id from
its partition index and position, small per-partition (or per partition and
group) counts give each partition's offset, and the result is offset plus the
row's place inside its partition. The sorted table is checkpointed to the
session's reliable checkpoint folder so both passes see the same rows in the
same places, even if an executor is lost in between.

- `global_rank`: 1..n over the whole table.
- `sequence_within_groups`: 1..n within each group.
- `running_total_within_groups`: cumulative sum within each group.
- `previous_within_groups`: values of the row before within each group.
- `large_groups`: the groups that need any of this; for all others a plain window does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.session import reliable_checkpoint

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33
LARGE_GROUP = 10_000  # rows; also how many large groups are told apart at most


def large_groups(df: DataFrame, group_col: str) -> list:
    """Groups with too many rows for one task: the 10,000 largest of those with more than 10,000 rows.

    Any other group has at most 10,000 rows or a ten-thousandth of the table. Rows without a group don't count.
    """
    counts = df.where(F.col(group_col).isNotNull()).groupBy(group_col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > LARGE_GROUP)
    return [r[0] for r in counts.orderBy(F.desc("_n")).limit(LARGE_GROUP).collect()]


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Append `rank_col` = 1, 2, ... following `order`, which must be a total order."""
    sorted_df = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    sorted_df = reliable_checkpoint(sorted_df)
    part = F.shiftright(F.col("_rid"), _PARTITION_SHIFT)
    pos = F.col("_rid") - F.shiftleft(part, _PARTITION_SHIFT)
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is over partitions, not rows.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    ranked = sorted_df.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return ranked.withColumn(
        rank_col, (F.coalesce(F.col("_off"), F.lit(0)) + pos + 1).cast("int")
    ).drop("_part", "_off", "_rid")


def sequence_within_groups(df: DataFrame, group_cols: list[str], order: list[Column],
                           seq_col: str = "seq") -> DataFrame:
    """Append `seq_col` = 1, 2, ... numbering the rows of each group in `order` (a total order).

    A window partitioned by the group would sort a hot group inside one task.
    Instead the whole table is range-partitioned and sorted by (group, order),
    which splits a hot group across many tasks. Each row's id encodes its
    partition and position; the first id and row count of every
    (partition, group) pair (at most partitions + groups pairs) give how many
    rows of the group precede each partition, and the sequence number is that
    count plus the row's place inside its partition.
    """
    keys = [F.col(c) for c in group_cols]
    sorted_df = (df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
                 .withColumn("_rid", F.monotonically_increasing_id()))
    sorted_df = reliable_checkpoint(sorted_df)
    part = F.shiftright(F.col("_rid"), _PARTITION_SHIFT)
    pieces = (sorted_df.groupBy(part.alias("_part"), *keys)
              .agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")))
    # The window runs over (partition, group) pieces, one row each, not over input rows.
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("_part", *group_cols, "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    out = sorted_df.withColumn("_part", part).join(pieces, ["_part", *group_cols])
    return out.withColumn(seq_col, F.col("_before") + F.col("_rid") - F.col("_first") + 1) \
        .drop("_part", "_rid", "_first", "_before")


def running_total_within_groups(df: DataFrame, group_cols: list[str], order: list[Column], value_col: str,
                                total_col: str = "running_total") -> DataFrame:
    """Append `total_col` = sum of `value_col` over the rows of the group up to and including this one.

    Like `sequence_within_groups`, the table is range-partitioned by (group,
    order), so a hot group spans many tasks. Each partition's slice of a group
    is summed on its own (a window keyed by partition and group, bounded by
    the partition's size), and the totals of the group's slices in earlier
    partitions (one row per partition and group) are added.
    """
    keys = [F.col(c) for c in group_cols]
    sorted_df = (df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
                 .withColumn("_rid", F.monotonically_increasing_id()))
    sorted_df = reliable_checkpoint(sorted_df)
    part = F.shiftright(F.col("_rid"), _PARTITION_SHIFT)
    staged = sorted_df.withColumn("_part", part)
    inside = Window.partitionBy("_part", *group_cols).orderBy("_rid").rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_inside", F.sum(value_col).over(inside))
    pieces = staged.groupBy("_part", *group_cols).agg(F.sum(value_col).alias("_piece"))
    # Over (partition, group) pieces, one row each.
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("_part", *group_cols, F.coalesce(F.sum("_piece").over(before), F.lit(0)).alias("_before"))
    out = staged.join(pieces, ["_part", *group_cols])
    return out.withColumn(total_col, F.col("_before") + F.col("_inside")).drop("_part", "_rid", "_inside", "_before")


def previous_within_groups(df: DataFrame, group_cols: list[str], order: list[Column], values: list[str],
                           previous_col: str = "previous", following: bool = False, spread: bool = True) -> DataFrame:
    """Append `previous_col`: a struct of `values` from the row before in the same group, NULL for a group's first row.

    With `following`, the values are those of the row after, without another sort.
    Rows without a group, NULL in one of `group_cols`, are left out.
    The rows of a hot group are spread over partitions, as in `running_total_within_groups`;
    the first row of a partition's slice takes its values from the last row of the slice before.
    That moves every row several times. Without `spread`, for a `df` that has no `large_groups`,
    each group is brought into one task, and rows that are partitioned by group already stay where they are.
    """
    keys, packed = [F.col(c) for c in group_cols], F.struct(*values)
    beside, nearest = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    if not spread:
        for key in keys:
            df = df.where(key.isNotNull())
        return df.withColumn(previous_col, beside(packed).over(Window.partitionBy(*keys).orderBy(*order)))
    sorted_df = (df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
                 .withColumn("_rid", F.monotonically_increasing_id()))
    sorted_df = reliable_checkpoint(sorted_df)
    staged = sorted_df.withColumn("_part", F.shiftright(F.col("_rid"), _PARTITION_SHIFT))
    inside = Window.partitionBy("_part", *group_cols).orderBy("_rid")
    pieces = staged.groupBy("_part", *group_cols).agg(nearest(packed, "_rid").alias("_edge"))
    # Over (partition, group) pieces, one row each.
    across = beside("_edge").over(Window.partitionBy(*group_cols).orderBy("_part"))
    out = staged.withColumn("_inside", beside(packed).over(inside)) \
        .join(pieces.select("_part", *group_cols, across.alias("_across")), ["_part", *group_cols])
    return out.withColumn(previous_col, F.coalesce("_inside", "_across")).drop("_part", "_rid", "_inside", "_across")
