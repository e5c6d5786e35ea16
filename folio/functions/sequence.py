"""Dense row numbers in a total order, computed without a single-task window.

A global ``row_number()`` window runs in one task. Here the rows are
range-partitioned on the order and sorted within each partition, and each
row's position in its partition comes from ``monotonically_increasing_id``,
whose low 33 bits count the rows of a partition in the order they are
produced. The numbered partitions are written to a table, so positions are
fixed once even if a task is retried. Each partition's base is the number
of rows in the partitions before it, from a table with one row per
partition; joining that small table is the only step left, so anything
downstream reads the numbered rows without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

ROW_BITS = 33


def with_dense_sequence(df: DataFrame, order_cols: list[str], name: str = "seq",
                        num_partitions: int | None = None, offset: int = 0) -> DataFrame:
    """Add ``name``: ``offset`` + 1, 2, ... following the total order ``order_cols``.

    ``order_cols`` must be a total order (no two rows equal on all of them).
    """
    return number_sorted_partitions(range_sorted(df, order_cols, num_partitions), name, offset)


def range_sorted(df: DataFrame, order_cols: list[str],
                 num_partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``order_cols`` and sorted within each partition."""
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)


def number_sorted_partitions(df: DataFrame, name: str = "seq", offset: int = 0) -> DataFrame:
    """Number the rows of ``df`` in partition order, then in the order each task yields them.

    ``df`` must come from :func:`range_sorted`, through order-preserving
    steps only (projections, filters, explodes), so that partition order
    followed by in-partition order is the intended total order.
    """
    part = F.spark_partition_id().cast("bigint")
    ranged = (df.withColumn("_part", part)
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part, ROW_BITS)))
    local = materialize(ranged, "dense-sequence")
    sizes = local.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    # One row per partition, so the broadcast is bounded by the partition count.
    return (local.join(F.broadcast(bases), "_part")
            .withColumn(name, (F.col("_base") + F.col("_pos") + F.lit(offset + 1)).cast("bigint"))
            .drop("_part", "_pos", "_base"))
