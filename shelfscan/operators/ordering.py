"""Order-dependent numbering without funnelling rows through one task.

A global ``row_number()`` (or one per category, when there are four categories) sends
every row to a single task. These operators give the same numbers with work spread
over all partitions:

1. range-partition the rows on the ordering key, so partition ``p`` holds a
   contiguous slice of the order, and sort each partition;
2. read each row's partition index and position inside its partition from
   ``monotonically_increasing_id`` (partition index in the upper bits);
3. count rows per partition (per partition and group for ranks): a table of at most
   ``partitions + groups`` rows, whose running sums give each partition's offset;
4. broadcast that small table back and add the offsets.

The tagged rows are staged once as Parquet in the shared scratch folder, so the
counts and the rows read the very same tags: range bounds come from sampling, and a
second evaluation (or a retried task upstream) could otherwise draw other bounds.
Staging also cuts the lineage for everything built on the numbers. The ordering key
must be unique within the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.settings import broadcast_if_small, stage

# monotonically_increasing_id() keeps the partition index above this bit.
_ROW_BITS = 33
_PART, _LOCAL = "_order_part", "_order_local"


def _partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order_cols: Sequence[str | Column]) -> DataFrame:
    tagged = (
        df.repartitionByRange(_partition_count(df), *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_order_tag", F.monotonically_increasing_id())
    )
    tagged = (
        tagged.withColumn(_PART, F.shiftright(F.col("_order_tag"), _ROW_BITS))
        .withColumn(_LOCAL, F.col("_order_tag").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .drop("_order_tag")
    )
    return stage(tagged, "ordered")


def number_in_order(df: DataFrame, order_cols: Sequence[str], out_col: str = "id",
                    start: int | Column = 1) -> DataFrame:
    """Add ``out_col`` = start, start + 1, ... following ``order_cols`` (a unique key).

    ``start`` may be a column, such as a scalar subquery for ``max(id) + 1``.
    """
    ranged = _ranged(df, order_cols)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: bounded by the partition count.
    offsets = counts.select(_PART, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(out_col, (start_col + F.col("_before") + F.col(_LOCAL)).cast("bigint"))
        .drop(_PART, _LOCAL, "_before")
    )


def rank_within(keys: DataFrame, group_cols: Sequence[str], order_col: str | Sequence[str],
                out_col: str) -> DataFrame:
    """Rank ``order_col`` (one column or several) within each group, from 1 and without gaps.

    ``keys`` must hold each (group, order) pair once. The offsets table holds at most one row
    per partition plus one per group, and is broadcast if that is few.
    """
    order_cols = [order_col] if isinstance(order_col, str) else order_col
    ranged = _ranged(keys, [*group_cols, *order_cols])
    stats = ranged.groupBy(_PART, *group_cols).agg(
        F.min(_LOCAL).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(_PART, *group_cols, "_first",
                           F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return (
        ranged.join(broadcast_if_small(offsets), [_PART, *group_cols])
        .withColumn(out_col, (F.col("_before") + F.col(_LOCAL) - F.col("_first") + 1).cast("int"))
        .drop(_PART, _LOCAL, "_before", "_first")
    )


def later_min_within(df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str,
                     out_col: str) -> DataFrame:
    """Add ``out_col``: the smallest ``value_col`` among later rows of the same group.

    "Later" means a larger ``order_col`` (unique within the group). Each range
    partition takes the minimum over its own later rows with a window per partition
    and group; a table of one minimum per partition and group supplies the rest.
    That table is small, and adaptive execution broadcasts it after measuring it.
    """
    ranged = _ranged(df, [*group_cols, order_col])
    # Rows go from last to first, so that each adds one value to a running minimum. A frame that
    # starts at the row and ends with the group would be read again for every row.
    inside = Window.partitionBy(_PART, *group_cols).orderBy(F.desc(order_col)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_part = ranged.groupBy(_PART, *group_cols).agg(F.min(value_col).alias("_part_min"))
    after = Window.partitionBy(*group_cols).orderBy(F.desc(_PART)).rowsBetween(Window.unboundedPreceding, -1)
    later_parts = per_part.select(_PART, *group_cols, F.min("_part_min").over(after).alias("_later_parts"))
    return (ranged.withColumn("_inside", F.min(value_col).over(inside))
            .join(later_parts, [_PART, *group_cols])
            .withColumn(out_col, F.least("_inside", "_later_parts"))
            .drop(_PART, _LOCAL, "_inside", "_later_parts"))


def last_known(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column], value: Column,
               out_col: str, including_own: bool = False) -> DataFrame:
    """Add ``out_col``: the latest ``value`` that is not NULL among earlier rows of the group.

    ``including_own`` lets a row see its own value first. Partitions are contiguous slices of
    the order, so only the first group of a partition can have begun before it. What it needs
    from there is the last value of the partitions before, a table of one row a partition;
    a group that holds most of the rows is never ordered in one task.
    """
    key = F.struct(*group_cols) if group_cols else F.struct(F.lit(0).alias("all"))
    ranged = _ranged(df.withColumn("_value", value), [*group_cols, *order_cols])
    known = F.when(F.col("_value").isNotNull(), F.col(_LOCAL))
    ends = ranged.groupBy(_PART).agg(F.max_by(F.struct(key.alias("key"), F.col("_value").alias("value")), known)
                                     .alias("_end"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(_PART, F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    inside = Window.partitionBy(_PART, *group_cols).orderBy(_LOCAL).rowsBetween(
        Window.unboundedPreceding, 0 if including_own else -1)
    return (ranged.join(F.broadcast(carried), _PART)  # one row a partition
            .withColumn(out_col, F.coalesce(
                F.last("_value", ignorenulls=True).over(inside),
                F.when(F.col("_carried.key").eqNullSafe(key), F.col("_carried.value"))))
            .drop(_PART, _LOCAL, "_value", "_carried"))


def middle_values(df: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str | None = None) -> DataFrame:
    """Every different value of a group, with the group's middle value, exactly.

    Returns the group, ``value_col``, ``rows`` (how often the value occurs), ``total`` (rows of
    the group) and ``middle``: the value in the middle of the group's rows in ascending order,
    the lower of the two for an even count. Equal values are counted on the map side, and the
    counts of a group are added up per range partition, so a group may hold most of the rows.
    Rows without a value are left out; group columns must not be NULL. A row counts as many
    times as ``count_col`` says, or once.
    """
    times = F.sum(count_col) if count_col else F.count(F.lit(1))
    counted = df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(times.alias("rows"))
    ranged = _ranged(counted, [*group_cols, value_col])
    part = [*group_cols, _PART]
    parts = ranged.groupBy(*part).agg(F.sum("rows").alias("_rows"))
    group = Window.partitionBy(*group_cols)
    parts = parts.select(
        *part, F.sum("_rows").over(group).alias("total"), F.col("_rows"),
        F.sum("_rows").over(group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, 0)).alias("_up_to"))
    # Rows of the group before the middle one, less those of earlier partitions.
    skipped = F.floor((F.col("total") - 1) / 2) - (F.col("_up_to") - F.col("_rows"))
    holding = parts.filter((skipped >= 0) & (skipped < F.col("_rows"))).select(*part, skipped.alias("_skipped"))
    running = F.sum("rows").over(Window.partitionBy(*part).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, 0))
    middles = (ranged.join(holding, part).withColumn("_running", running)
               .filter((F.col("_running") > F.col("_skipped"))
                       & (F.col("_running") - F.col("rows") <= F.col("_skipped")))
               .select(*group_cols, F.col(value_col).alias("middle")))
    return (ranged.join(parts.join(middles, list(group_cols)).select(*part, "total", "middle"), part)
            .select(*group_cols, value_col, "rows", "total", "middle"))


def middle_value(df: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str | None = None) -> DataFrame:
    """One row a group: its columns, ``total`` and ``middle``, as in ``middle_values``."""
    return (middle_values(df, group_cols, value_col, count_col).filter(F.col(value_col) == F.col("middle"))
            .select(*group_cols, "total", "middle"))


def late_rows(rows: DataFrame, group_cols: list[str], seq_col: str, time_col: str) -> DataFrame:
    """Rows stored later than some row that comes after them in ``seq_col`` order.

    ``rows`` holds one ``time_col`` per (group, ``seq_col``). A row is late when a row
    of the same group with a larger ``seq_col`` has a smaller ``time_col``;
    ``delay_us`` is its time minus the earliest time among those later rows. The
    later minimum is found per range partition, so a group holding most of the rows
    is never ordered in one task.
    """
    with_min = later_min_within(rows, group_cols, seq_col, time_col, "_later_min")
    return (with_min.filter(F.col("_later_min") < F.col(time_col))
            .select(*group_cols, seq_col, time_col,
                    (F.unix_micros(time_col) - F.unix_micros("_later_min")).alias("delay_us")))
