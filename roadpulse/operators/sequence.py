"""Ordered operations within groups that may be huge: positions, previous row,
running sums and ranks.

A plain ``Window.partitionBy(group)`` sorts each whole group in one task, so a
group holding a large share of all rows (a shared driver account, a vehicle
that never stops) would land in a single task. These helpers cut each group
into *blocks*: a deterministic function of the row that never decreases
along the order (the hour of an event, the travel of a driver's row, a bucket
of a count). Then:

1. a window over (group, block) computes the local result; the exchange is on
   (group, block), so a big group spreads over as many tasks as it has blocks;
2. one row per (group, block) carries what later blocks need (row count, sum,
   last row) and is accumulated along the blocks of the group with a window
   over that small table;
3. the carries are joined back on (group, block).

Because blocks come from the data, every branch of the plan agrees on them,
whatever the shuffle order. The carry table has one row per block, so it grows
with time span and group count, never with the rows in a block. Where a group
can have very many blocks, they are summed in blocks of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_block"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def _join_carry(local: DataFrame, carry: DataFrame, group: Sequence[str]) -> DataFrame:
    """Join carries on group and block, null-safe on the group columns."""
    renamed = carry.select(F.col(_BLOCK).alias("_c_block"),
                           *[F.col(g).alias(f"_c_{g}") for g in group],
                           *[c for c in carry.columns if c not in (_BLOCK, *group)])
    cond = F.col(_BLOCK).eqNullSafe(F.col("_c_block"))
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_c_{g}"))
    return local.join(renamed, cond, "left").drop("_c_block", *[f"_c_{g}" for g in group])


def running_sum(df: DataFrame, group: Sequence[str], order: Sequence[str], block: Column,
                value: Column, name: str, coarser: Callable[[Column], Column] | None = None) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the group's rows up to and
    including this one, in ``order`` (unique within a group). ``block`` must
    not decrease along ``order`` within a group, nor ``coarser`` (a block of
    blocks) along the blocks."""
    blocked = df.withColumn(_BLOCK, block).withColumn("_v", value)
    w = Window.partitionBy(*group, _BLOCK).orderBy(*_cols(order))
    local = blocked.withColumn(
        "_local", F.sum("_v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_block = blocked.groupBy(*group, _BLOCK).agg(F.sum("_v").alias("_block_sum"))
    if coarser is None:
        before = (Window.partitionBy(*group).orderBy(_BLOCK)
                  .rowsBetween(Window.unboundedPreceding, -1))
        carry = per_block.select(*group, _BLOCK, F.sum("_block_sum").over(before).alias("_offset"))
    else:
        inner = per_block.withColumnRenamed(_BLOCK, "_inner")
        summed = running_sum(inner, group, ["_inner"], coarser(F.col("_inner")), F.col("_block_sum"), "_upto")
        carry = summed.select(*group, F.col("_inner").alias(_BLOCK), (F.col("_upto") - F.col("_block_sum")).alias("_offset"))
    out = _join_carry(local, carry, group)
    return (out.withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
            .drop(_BLOCK, "_v", "_local", "_offset"))


def positions(df: DataFrame, group: Sequence[str], order: Sequence[str], block: Column,
              name: str = "position", coarser: Callable[[Column], Column] | None = None) -> DataFrame:
    """Adds ``name``: 1, 2, ... within each group in ``order`` (keys unique)."""
    return running_sum(df, group, order, block, F.lit(1).cast("long"), name, coarser)


def previous_row(df: DataFrame, group: Sequence[str], order: Sequence[str], block: Column,
                 carried: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Adds ``prefix + c`` for each carried column: its value on the group's
    previous row in ``order`` (null on the group's first row)."""
    blocked = df.withColumn(_BLOCK, block)
    w = Window.partitionBy(*group, _BLOCK).orderBy(*_cols(order))
    row = F.struct(*_cols(carried))
    local = blocked.withColumn("_prev", F.lag(row).over(w))
    per_block = blocked.groupBy(*group, _BLOCK).agg(
        F.max_by(row, F.struct(*_cols(order))).alias("_last"))
    carry = per_block.select(
        *group, _BLOCK,
        F.lag("_last").over(Window.partitionBy(*group).orderBy(_BLOCK)).alias("_carry"))
    out = _join_carry(local, carry, group)
    prev = F.when(F.col("_prev").isNull(), F.col("_carry")).otherwise(F.col("_prev"))
    return out.withColumn("_p", prev).select(
        *df.columns, *[F.col(f"_p.{c}").alias(prefix + c) for c in carried])


def ranks(df: DataFrame, group: Sequence[str], value: str, block: Column, name: str = "rank") -> DataFrame:
    """Adds ``name``: rank of ``value`` within the group, ascending, where equal
    values share a rank and the next rank skips (1, 1, 3).

    Only the distinct values are ordered, each with its number of rows, so a
    value that many rows share is never sorted in one task. ``block`` must not
    decrease with ``value``.
    """
    sizes = df.groupBy(*group, value).agg(F.count("*").alias("_n"))
    upto = running_sum(sizes, group, [value], block, F.col("_n"), "_upto")
    return df.join(upto.select(*group, value, (F.col("_upto") - F.col("_n") + 1).alias(name)), [*group, value])


def hour_block(ts: Column) -> Column:
    """Block of a time-ordered row: its hour since the epoch."""
    return F.floor(F.unix_seconds(ts) / 3600)


def bucket_block(value: Column, width: float) -> Column:
    """Block of a numerically ordered row: its bucket of ``width``."""
    return F.floor(value / F.lit(width))
