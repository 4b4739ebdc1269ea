"""Row positions within groups that may be very large.

A window ``row_number()`` over one group runs in one task, so a group holding a third
of the data would be processed by a single core. ``positions`` instead sorts globally:
the range partitioner samples the sort keys and splits a large group over many
partitions. Each task counts the rows of a group as they pass. Only a group that began in
an earlier partition, at most one in each, needs the number of its rows there.

The numbered rows are stored in the shared folder before they are counted, so an executor
loss cannot renumber rows in between.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions.shipping import ship_module
from feedhouse.session import run_folder


def _count_in_groups(group_cols: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fill ``_place`` with the 1-based position of each row among those of its group in the partition."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, n = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.zeros(batch.num_rows - 1, dtype=bool)
            for column in (batch[c] for c in group_cols):
                differs = pc.fill_null(pc.not_equal(column[1:], column[:-1]), False)
                one_null = pc.xor(pc.is_null(column[1:]), pc.is_null(column[:-1]))
                new |= pc.or_(differs, one_null).to_numpy(zero_copy_only=False)
            starts = np.concatenate(([0], np.flatnonzero(new) + 1))
            place = np.arange(batch.num_rows) - np.repeat(starts, np.diff(np.append(starts, batch.num_rows))) + 1
            if [batch[c][0].as_py() for c in group_cols] == last:
                place[:starts[1] if len(starts) > 1 else None] += n
            last, n = [batch[c][-1].as_py() for c in group_cols], int(place[-1])
            yield batch.set_column(batch.schema.get_field_index("_place"), "_place", pa.array(place, pa.int64()))
    return count


def positions(df: DataFrame, group_cols: list[str], order_cols: list[Column | str], name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ``order_cols`` order.

    ``order_cols`` must order the rows of a group totally (end with a unique key).
    """
    ordered = (df.orderBy(*[F.col(c) for c in group_cols], *order_cols)
               .withColumn("_part", F.spark_partition_id()).withColumn("_place", F.lit(0).cast("long")))
    path = run_folder(df.sparkSession, "positions")
    ordered.mapInArrow(_count_in_groups(group_cols), ordered.schema).write.parquet(path)
    placed = df.sparkSession.read.schema(ordered.schema).parquet(path)
    counts = placed.groupBy("_part", *group_cols).agg(F.max("_place").alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begun = (counts.withColumn("_before", F.sum("_n").over(earlier)).filter("_before > 0")
             .select(F.col("_part").alias("_p"), "_before", *[F.col(c).alias(f"_g_{c}") for c in group_cols]))
    # Group keys may be null (rows without an owner), so they are matched null-safely.
    same = placed["_part"] == begun["_p"]
    for c in group_cols:
        same = same & placed[c].eqNullSafe(begun[f"_g_{c}"])
    return (placed.join(F.broadcast(begun), same, "left").drop("_p", *[f"_g_{c}" for c in group_cols])
            .withColumn(name, F.col("_place") + F.coalesce("_before", F.lit(0))).drop("_part", "_place", "_before"))


def running_positions(df: DataFrame, group_cols: list[str], parts: list[str], place: str, name: str = "pos",
                      block: int = 1 << 16) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group, by ``parts`` and then ``place``.

    For rows that already know their place in a part, such as a file; places may have gaps but
    don't repeat. Nothing is sorted globally: rows are counted in blocks of ``block`` places, the
    counts are summed up over the blocks of a group, and each block is numbered by itself.
    """
    blocks = df.withColumn("_block", F.floor(F.col(place) / block))
    key = [*group_cols, *parts, "_block"]
    earlier = Window.partitionBy(*group_cols).orderBy(*parts, "_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = (blocks.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    within = F.row_number().over(Window.partitionBy(*key).orderBy(place))
    return (blocks.withColumn("_within", within).join(counts, key)
            .withColumn(name, (F.col("_before") + F.col("_within")).cast("long")).drop("_block", "_before", "_within"))


def running(df: DataFrame, group_cols: list[str], place: str, name: str, value: Column, how: str = "sum",
            block: int = 1 << 16) -> DataFrame:
    """Add ``name``: the sum or (``how="max"``) the greatest ``value`` of its group's rows up to each row, by ``place``.

    Null values don't count. As in ``running_positions``, only one value per block of places is summed
    up over a whole group, so many tasks share one large group.
    """
    total, both = {"sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))), "max": (F.max, F.greatest)}[how]
    blocks = df.withColumn("_value", value).withColumn("_block", F.floor(F.col(place) / block))
    key = [*group_cols, "_block"]
    earlier = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (blocks.groupBy(*key).agg(total("_value").alias("_own"))
              .withColumn("_before", total("_own").over(earlier)).drop("_own"))
    within = Window.partitionBy(*key).orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    return (blocks.withColumn("_within", total("_value").over(within)).join(before, key)
            .withColumn(name, both(F.col("_before"), F.col("_within"))).drop("_value", "_block", "_before", "_within"))


ship_module(__name__)
