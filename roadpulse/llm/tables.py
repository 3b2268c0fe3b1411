"""Reading corpus tables and keeping intermediate ones.

Operators read a document's text once, keep the slim facts they need in a
Parquet table under the session's checkpoint folder, and go on from there. A
lost executor then costs a reread of those files, not another pass over the
text, and the planner knows a kept table's true size when it chooses a join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.session import work_dir
from roadpulse.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def keep(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back."""
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The given (or all) columns as one struct, so that no name can clash with an operator's own."""
    return F.struct(*[F.col(f"`{c}`") for c in (columns if columns is not None else df.columns)])


def with_fields(df: DataFrame, columns: list[str], ddl: str) -> StructType:
    """The schema of some columns of ``df`` with more fields after them."""
    return StructType([df.schema[c] for c in columns] + StructType.fromDDL(ddl).fields)


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def running(values: Column, combine: Callable[[Column, Column], Column], size: int = 256) -> Column:
    """Of each entry of a number array, all up to it combined.

    An array grows by being copied, so this is done in slices of ``size``
    first and then over their last entries: the work grows with the array.
    """
    def grown(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<bigint>"), lambda seen, x: F.array_append(
            seen, F.coalesce(combine(F.get(seen, F.size(seen) - 1), x), x)))

    def joined(parts: Column) -> Column:
        return with_value(grown(F.transform(parts, lambda p: F.get(p, F.size(p) - 1))), lambda ends: F.flatten(F.transform(
            parts, lambda part, k: with_value(F.get(ends, k - 1), lambda before: F.transform(
                part, lambda x: F.coalesce(combine(before, x), x))))))

    return with_value(values, lambda own: F.when(F.size(own) <= size, grown(own)).otherwise(with_value(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(own), F.lit(1)), F.lit(size)), lambda at: grown(F.slice(own, at, size))), joined)))
